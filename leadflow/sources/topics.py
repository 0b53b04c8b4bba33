"""Topics: named streaming sources and sinks that agents consume from and publish to."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import lookup_constant
from leadflow.sources.outputs import (
    BATCH_SUFFIX_PATTERN,
    AppendTable,
    latest_batch_per_stream,
)
from leadflow.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from leadflow.storage import Location

EARLIEST = "earliest"
LATEST = "latest"

# Metadata that an agent publishes alongside the payload. Text-only topics omit it.
HEADER_SCHEMA = "agent string, status string, cause string, rounds int"

# Prevents a large backlog from becoming a single micro-batch that commits nothing until it finishes.
MESSAGES_PER_BATCH = 500_000_000
# Approximate Parquet size of a short message. File streams are rate-limited by bytes, not rows.
_STORED_MESSAGE_BYTES = 128


def file_stream_options(batch_size: int = MESSAGES_PER_BATCH) -> dict[str, str]:
    """Return options for micro-batches of roughly ``batch_size`` messages, reading whole files of any age."""
    return {
        "maxBytesPerTrigger": str(batch_size * _STORED_MESSAGE_BYTES),
        "maxFileAge": "36500d",
    }


class Topic(ABC):
    """A source and sink of messages with ``message_id``, ``produced_at`` and a ``raw_data`` payload.

    ``start`` sets the starting position for a consumer with no checkpoint: ``earliest`` includes
    the backlog, while ``latest`` reads only new messages.
    """

    def __init__(self, start: str = EARLIEST):
        if start not in (EARLIEST, LATEST):
            raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")
        self.start = start

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(
        self, checkpoint: Location, batch_size: int = MESSAGES_PER_BATCH
    ) -> DataFrame:
        """Stream roughly ``batch_size`` messages per micro-batch for the consumer tracked by ``checkpoint``."""

    @abstractmethod
    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        """Append messages. Republishing a ``delivery`` is a no-op if the topic can detect duplicates."""

    def name_in_sql(self, view_name: str) -> None:
        """Register the topic as a temporary view. No options or credentials are stored in the catalog."""
        self.read().createOrReplaceTempView(view_name)


class FolderTopic(Topic):
    """A topic backed by Parquet partitions in a shared directory, with exactly-once delivery."""

    def __init__(self, location: Location, start: str = EARLIEST):
        super().__init__(start)
        self.table = AppendTable(location, f"{MESSAGE_SCHEMA}, {HEADER_SCHEMA}")

    def read(self) -> DataFrame:
        return self.table.read().drop("delivery")

    def stream(
        self, checkpoint: Location, batch_size: int = MESSAGES_PER_BATCH
    ) -> DataFrame:
        skipped_batches = (checkpoint / "skipped-backlog").remember(
            lambda: " ".join(
                latest_batch_per_stream(
                    self.table.deliveries() if self.start == LATEST else []
                ).values()
            )
        )
        # File timestamps reflect write time, so Spark can safely expire old entries with the default maxFileAge.
        messages_df = self.table.stream(
            maxBytesPerTrigger=file_stream_options(batch_size)["maxBytesPerTrigger"]
        )
        if skipped_batches:
            # Filtering on the delivery partition column prunes the backlog without opening its files.
            stream_prefix = F.regexp_replace("delivery", BATCH_SUFFIX_PATTERN, "-")
            last_skipped = F.coalesce(
                lookup_constant(
                    stream_prefix, latest_batch_per_stream(skipped_batches.split())
                ),
                F.lit(""),
            )
            messages_df = messages_df.where(F.col("delivery") > last_skipped)
        return messages_df.select(*MESSAGE_COLUMNS)

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        self.table.append(messages_df, delivery)


class ArchiveTopic(Topic):
    """A read-only topic that replays a stored message table in place from the beginning."""

    def __init__(self, location: Location):
        super().__init__(EARLIEST)
        self._location = location

    def read(self) -> DataFrame:
        return self._location.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self._location.path
        )

    def stream(
        self, checkpoint: Location, batch_size: int = MESSAGES_PER_BATCH
    ) -> DataFrame:
        path = self._location.path
        if self._location.is_file():
            # File streams require a directory or a glob, so convert the single file path to a glob.
            path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
        reader = self._location.spark.readStream.schema(MESSAGE_SCHEMA)
        return (
            reader.options(**file_stream_options(batch_size))
            .parquet(path)
            .select(*MESSAGE_COLUMNS)
        )

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        raise PermissionError(
            f"{self._location.path} is an archive and cannot be published to"
        )

"""Read and write topics on a secured Kafka broker using Spark's ``spark-sql-kafka`` connector."""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from leadflow.sources.topics import EARLIEST, LATEST, MESSAGES_PER_BATCH, Topic
from leadflow.storage import Location

# Client properties managed by the connector: setting them is either rejected or causes conflicts between queries.
_SPARK_MANAGED_PROPERTIES = frozenset(
    {
        "auto.offset.reset",
        "enable.auto.commit",
        "group.id",
        "interceptor.classes",
        "key.deserializer",
        "key.serializer",
        "value.deserializer",
        "value.serializer",
    }
)
# Authentication defaults for clients with a JAAS config; explicit properties take precedence.
_AUTH_DEFAULTS = {"security.protocol": "SASL_SSL", "sasl.mechanism": "PLAIN"}

_OFFSET_BITS = 48
_PROPERTY = re.compile(r"((?:\\.|[^\\=:\s])*)\s*[=:]?\s*(.*)")
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|(.))")
_ESCAPED_CONTROLS = {"t": "\t", "n": "\n", "f": "\f", "r": "\r"}


def read_properties(path: str | Path) -> dict[str, str]:
    """Parse a Java properties file, handling comments, escapes and line continuations."""
    properties = {}
    lines = (
        line.lstrip() for line in Path(path).read_text(encoding="latin-1").split("\n")
    )
    for line in lines:
        if not line or line[0] in "#!":
            continue
        while (len(line) - len(line.rstrip("\\"))) % 2:
            line = line[:-1] + next(lines, "")
        key, value = _PROPERTY.fullmatch(line).groups()
        properties[_unescape(key)] = _unescape(value)
    return properties


def _unescape(text: str) -> str:
    return _ESCAPE.sub(
        lambda m: chr(int(m[1], 16)) if m[1] else _ESCAPED_CONTROLS.get(m[2], m[2]),
        text,
    )


def connector_options(properties: Mapping[str, str]) -> dict[str, str]:
    """Convert Kafka client properties to connector options. The JAAS config is passed through unparsed."""
    if not properties.get("bootstrap.servers"):
        raise ValueError("the broker properties lack bootstrap.servers")
    settings = {
        **(_AUTH_DEFAULTS if "sasl.jaas.config" in properties else {}),
        **properties,
    }
    return {
        f"kafka.{key}": value
        for key, value in settings.items()
        if key not in _SPARK_MANAGED_PROPERTIES
    }


class BrokerTopic(Topic):
    """A Kafka topic of unkeyed UTF-8 messages with at-least-once delivery.

    Message IDs are derived from the partition and offset. IDs and headers are not published.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        properties: Mapping[str, str],
        start: str = LATEST,
        *,
        producer_properties: Mapping[str, str] | None = None,
        messages_per_batch: int = 1_000_000,
    ):
        super().__init__(start)
        self._spark = spark
        self._messages_per_batch = messages_per_batch
        self._reading = {**connector_options(properties), "subscribe": name}
        # A batch write succeeds only after all in-sync replicas acknowledge it.
        self._writing = {
            **connector_options(producer_properties or properties),
            "kafka.acks": "all",
            "topic": name,
        }

    def read(self) -> DataFrame:
        return _as_messages(
            self._consume(
                self._spark.read.options(**self._reading, startingOffsets=EARLIEST)
            )
        )

    def stream(
        self, checkpoint: Location, batch_size: int = MESSAGES_PER_BATCH
    ) -> DataFrame:
        offset_options = {
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": min(batch_size, self._messages_per_batch),
        }
        return _as_messages(
            self._consume(
                self._spark.readStream.options(**self._reading, **offset_options)
            )
        )

    def publish(self, messages_df: DataFrame, delivery_id: str) -> None:
        records_df = messages_df.select(F.col("raw_data").cast("binary").alias("value"))
        self._produce(records_df.write.options(**self._writing).mode("append"))

    def _consume(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.format("kafka").load()

    def _produce(self, writer: DataFrameWriter) -> None:
        writer.format("kafka").save()


def _as_messages(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("timestamp").alias("produced_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw_data"),
    )

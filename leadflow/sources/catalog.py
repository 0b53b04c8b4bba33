"""Topics registered as Spark catalog tables so they can be queried with SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from leadflow.operators.frames import empty_dataframe, union_all
from leadflow.sources.outputs import validate_batch_name
from leadflow.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from leadflow.sources.topics import (
    EARLIEST,
    HEADER_SCHEMA,
    MESSAGES_PER_BATCH,
    ArchiveTopic,
    Topic,
    file_stream_options,
)
from leadflow.storage import Location

_OUTPUT_SCHEMA = f"{MESSAGE_SCHEMA}, {HEADER_SCHEMA}"


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def validate_sql_name(name: str) -> str:
    """Validate an optionally qualified table or function name before it is interpolated into SQL."""
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


class TableTopic(Topic):
    """A topic backed by a catalog table of raw messages, always read from the earliest message."""

    def __init__(self, name: str, location: Location):
        super().__init__(EARLIEST)
        self.name = validate_sql_name(name)
        self._location = location

    @classmethod
    def declare_input(cls, name: str, location: Location) -> TableTopic:
        """Register existing Parquet messages as an external table."""
        location.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {validate_sql_name(name)} ({MESSAGE_SCHEMA}) "
            f"USING parquet LOCATION {sql_literal(location.path)}"
        )
        return cls(name, location)

    @classmethod
    def declare_output(cls, name: str, location: Location) -> TableTopic:
        """Register an output table partitioned by ``delivery``, with the same layout as ``FolderTopic``."""
        location.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {validate_sql_name(name)} ({_OUTPUT_SCHEMA}, delivery string) "
            "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (delivery) "
            f"LOCATION {sql_literal(location.make_folder().path)}"
        )
        if location.children():
            # Existing partitions may predate the catalog entry.
            location.spark.catalog.recoverPartitions(name)
        return cls(name, location)

    def read(self) -> DataFrame:
        spark = self._location.spark
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).drop("delivery")

    def stream(
        self, checkpoint: Location, batch_size: int = MESSAGES_PER_BATCH
    ) -> DataFrame:
        if self._location.is_file():
            # Spark can only stream a table by name if its location is a directory.
            return ArchiveTopic(self._location).stream(checkpoint, batch_size)
        reader = self._location.spark.readStream.options(
            **file_stream_options(batch_size)
        )
        return reader.table(self.name).select(*MESSAGE_COLUMNS)

    def publish(self, messages_df: DataFrame, delivery: str) -> None:
        spark = messages_df.sparkSession
        partition_literal = sql_literal(validate_batch_name(delivery))
        if (self._location / f"delivery={delivery}").exists():
            # A previous attempt wrote the files but may have failed before registering the partition.
            spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (delivery = {partition_literal})"
            )
            return
        # Dynamically overwriting a new partition acts as an append that uses its own staging directory
        # and commits by rename, so multiple agents can insert into the same table concurrently.
        spark.sql(
            f"INSERT OVERWRITE {self.name} SELECT *, {partition_literal} AS delivery FROM {{rows}}",
            rows=union_all([empty_dataframe(spark, _OUTPUT_SCHEMA), messages_df]),
        )

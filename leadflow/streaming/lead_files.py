"""Ingestion of exported lead files into a typed table.

An export consists of text files partitioned by day (``produced_on=YYYY-MM-DD``). Each line contains a
message ID and a JSON payload, separated by a tab.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.functions.documents import with_parsed_json
from leadflow.functions.leads import LEAD_FIELDS, get_lead_field, invalid_lead_reason
from leadflow.sources.topics import file_stream_options
from leadflow.storage import Location
from leadflow.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger

EXPORT_SCHEMA = "value string, produced_on date"
LEAD_SCHEMA = f"message_id bigint, {', '.join(f'{name} string' for name in LEAD_FIELDS)}, produced_on date"
QUARANTINE_SCHEMA = "message_id bigint, line string, cause string, produced_on date"


class LeadFileLoader:
    """Writes valid lines to a lead table partitioned by day, and all other lines to a quarantine table.

    Spark's file source and sink track processed files in metadata logs, so reloading an export is
    idempotent, late-arriving files are picked up, and a crash exposes no partial output.
    """

    def __init__(self, folder: Location):
        self._folder = folder

    def start(
        self, export_folder: Location, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        reader = export_folder.spark.readStream.schema(EXPORT_SCHEMA).options(
            **file_stream_options()
        )
        parts = F.split("value", "\t", 2)
        lines = reader.text(export_folder.path, lineSep="\n").withColumn(
            "message_id", F.get(parts, 0).try_cast("bigint")
        )
        quarantine_reason = F.when(F.isnull("message_id"), "no_message_id").otherwise(
            invalid_lead_reason()
        )
        lines = with_parsed_json(lines, "doc", F.get(parts, 1)).withColumn(
            "cause", quarantine_reason
        )
        leads = lines.where("cause IS NULL").select(
            "message_id",
            *[get_lead_field(name).alias(name) for name in LEAD_FIELDS],
            "produced_on",
        )
        invalid_lines = lines.where("cause IS NOT NULL").selectExpr(
            "message_id", "value AS line", "cause", "produced_on"
        )
        writers = {
            "leads": leads.writeStream.partitionBy("produced_on"),
            "quarantine": invalid_lines.writeStream,
        }
        return [
            writer.trigger(**trigger).start(
                (self._folder / name).path,
                "parquet",
                checkpointLocation=(self._folder / "checkpoints" / name).path,
            )
            for name, writer in writers.items()
        ]

    def leads(self) -> DataFrame:
        return self._read("leads", LEAD_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self._folder.spark.read.schema(schema).parquet(
            (self._folder / table_name).path
        )

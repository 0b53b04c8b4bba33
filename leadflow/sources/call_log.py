"""Write the model call log and read deduplicated views of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.chat import extract_reply_text, extract_tool_calls
from leadflow.functions.documents import with_parsed_json
from leadflow.functions.text import lookup_constant
from leadflow.operators.ranking import first_per_key, newest_first
from leadflow.sources.outputs import AppendTable
from leadflow.sources.tables import SCHEMAS, Tables
from leadflow.storage import Location

# The input topic of each logged agent, and the round in which it returns its final answer.
AGENT_TOPICS = {
    "research": "incoming_leads",
    "scoring": "researched_leads",
    "outreach": "scored_leads",
    "nurture": "scored_leads",
    "hotel": "hotel_requests",
}
LAST_ROUNDS = {"research": 2, "scoring": 1, "outreach": 2, "nurture": 2, "hotel": 2}


class CallLog:
    """The ``model_calls`` table in a folder, where agents append every model call for reporting.

    It extends the base schema with ``tool_results``: each result as sent to the model, with the ``id`` and
    ``name`` of its tool call. ``call_id`` is a 64-bit hash of the delivery ID, message ID and round.
    """

    def __init__(self, folder: Location):
        schema = f"{SCHEMAS['model_calls']}, tool_results array<struct<id:string,name:string,content:string>>"
        self._table = AppendTable(folder / "model_calls.parquet", schema)

    def append(self, results_df: DataFrame, model_name: str, delivery_id: str) -> None:
        """Append the ``calls`` from an agent's results, skipping deliveries that are already logged."""
        calls_df = results_df.select(
            "agent", "message_id", F.posexplode("calls")
        ).selectExpr(
            "agent", "message_id", "pos + 1 AS call_round", "col.call.*", "col.results"
        )
        tool_results = F.zip_with(
            extract_tool_calls(F.col("choices")),
            "results",
            lambda tool_call, content: tool_call.dropFields("arguments").withField(
                "content", content
            ),
        )
        log_df = calls_df.withColumns(
            {
                "call_id": F.xxhash64(F.lit(delivery_id), "message_id", "call_round"),
                "model_name": F.lit(model_name),
                "tool_results": tool_results,
            }
        )
        self._table.append(log_df.drop("results"), delivery_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("delivery")


def lookup_by_agent(mapping: dict) -> Column:
    """Look up the ``agent`` column in ``mapping``, returning null for unmapped agents."""
    return lookup_constant(F.col("agent"), mapping)


def is_successful_call() -> Column:
    return F.col("http_status").eqNullSafe(200)


def is_answer() -> Column:
    """Check whether the call succeeded in its agent's last round, making its reply final."""
    return is_successful_call() & F.col("call_round").eqNullSafe(
        lookup_by_agent(LAST_ROUNDS)
    )


def calls(tables: Tables, *columns: str, where: Column | None = None) -> DataFrame:
    """Return deduplicated calls matching ``where``, with ``call_id`` and the given columns."""
    log_df = tables.read("model_calls")
    return (
        (log_df if where is None else log_df.where(where))
        .select("call_id", *columns)
        .distinct()
    )


def answers(tables: Tables, *agents: str) -> DataFrame:
    """Return the given agents' deduplicated answers, with raw text in ``reply`` and parsed JSON in ``answer``."""
    return _with_answer(_get_final_replies(tables, agents).distinct())


def newest_answers(tables: Tables, *agents: str) -> DataFrame:
    """Like :func:`answers`, but return only the latest answer per agent and message, with its ``model_name``."""
    sort_order = newest_first("started_at", "call_id")
    return _with_answer(
        first_per_key(
            _get_final_replies(tables, agents, "model_name"),
            ["agent", "message_id"],
            sort_order,
        )
    )


def _get_final_replies(
    tables: Tables, agents: tuple[str, ...], *columns: str
) -> DataFrame:
    final_calls_df = tables.read("model_calls").where(
        F.col("agent").isin(*agents) & is_answer()
    )
    reply = extract_reply_text(F.col("choices")).alias("reply")
    return final_calls_df.select(
        "call_id", "agent", "message_id", "started_at", *columns, reply
    )


def _with_answer(replies_df: DataFrame) -> DataFrame:
    return with_parsed_json(replies_df, "answer", F.col("reply"))

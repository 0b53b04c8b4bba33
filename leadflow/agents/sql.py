"""SQL interface to the lead pipeline steps.

Scoring depends only on the message, so it is a string-to-string scalar function::

    SELECT score_lead(raw_data) FROM researched_leads

A step with tools joins other tables between its two model rounds, which a scalar function cannot do.
:class:`SqlStepRunner` exposes every step as a table function instead, with one output row per message::

    SELECT raw_data FROM write_nurture(TABLE(SELECT * FROM scored_leads)) WHERE raw_data <> ''

In SQL, a failure returns a short error string in place of the result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.agents import prompts
from leadflow.agents.leads import ROUTES, LeadChain
from leadflow.agents.prompts import DEFAULT_PRODUCT, PromptTemplate
from leadflow.agents.spec import REPLY_NOT_JSON, Agent, OnError
from leadflow.functions.documents import (
    LEADING_SCALAR_PATTERN,
    WHITESPACE_ONLY_PATTERN,
    has_key,
)
from leadflow.functions.leads import next_step, research_skip_reason
from leadflow.functions.text import PRINTABLE_ASCII_PATTERN, to_format_pattern
from leadflow.models.base import SCORING_TIMEOUT_SECONDS, Model
from leadflow.operators.inference import RESPONSE_TYPE, make_model_udf
from leadflow.session import prepare
from leadflow.sources.catalog import sql_literal, validate_sql_name
from leadflow.storage import pinned, unique_name

# Tokens needed to find the end of a table argument: quoted text, comments, function calls and parentheses.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?is)'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
    r"|(?P<opens>(?:\b(?P<function>\w+)\s*(?=\(\s*TABLE\b))?\()|(?P<closes>\))"
)


def _create_temp_function(spark: SparkSession, signature: str, body: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_text_functions(spark: SparkSession) -> None:
    """Register ``clean_text(text)`` and ``read_json(text)``."""
    _create_temp_function(
        prepare(spark),
        "clean_text(text STRING)",
        f"regexp_replace(text, {sql_literal(PRINTABLE_ASCII_PATTERN)}, '$1')",
    )
    _create_temp_function(
        spark,
        "read_json(text STRING)",
        f"""coalesce(
            try_parse_json(text),
            try_parse_json(if(
                text RLIKE {sql_literal(WHITESPACE_ONLY_PATTERN)},
                'null',
                regexp_extract(text, {sql_literal(LEADING_SCALAR_PATTERN)}))))""",
    )


def register_model(spark: SparkSession, name: str, model: Model) -> None:
    """Register ``name(prompt)``: one model call without tools, returning a ``(status, reply, error)`` struct."""
    spark.udf.register(f"{validate_sql_name(name)}_call", make_model_udf(spark, model))
    _create_temp_function(
        spark,
        f"{name}_reply(response {RESPONSE_TYPE})",
        "struct(response.status, response.reply, response.error)",
    )
    _create_temp_function(
        spark, f"{name}(prompt STRING)", f"{name}_reply({name}_call(struct(prompt)))"
    )


def register_scoring(
    spark: SparkSession,
    model: Model,
    name: str = "score_lead",
    product: str = DEFAULT_PRODUCT,
    prompt_template: PromptTemplate = prompts.SCORING_PROMPT,
) -> None:
    """Register ``name(raw_data)``, which returns the scored lead or the error cause.

    ``<name>_result`` returns a struct with the ``status`` and the same text in ``payload``. The steps
    are nested functions because Spark evaluates each argument once, however often the function body
    references it. Each message is therefore parsed once and triggers at most one model call.
    """
    register_text_functions(spark)
    register_model(
        spark,
        f"{name}_model",
        replace(
            model,
            system=prompt_template.system,
            timeout=min(model.timeout, SCORING_TIMEOUT_SECONDS),
        ),
    )
    _create_temp_function(
        spark,
        f"{name}_outcome(raw_data STRING, doc VARIANT, obstacle STRING, answer VARIANT)",
        f"""CAST(CASE
            WHEN obstacle = 'passthrough' THEN ('passthrough', concat(raw_data))
            WHEN answer IS NULL THEN ('error', coalesce(obstacle, '{REPLY_NOT_JSON}'))
            ELSE ('ok', to_json(struct(doc:lead_data AS lead_data, answer AS lead_evaluation)))
        END AS STRUCT<status: STRING, payload: STRING>)""",
    )
    _create_temp_function(
        spark,
        f"{name}_answered(raw_data STRING, doc VARIANT, obstacle STRING, "
        "called STRUCT<status: STRING, reply: STRING, error: STRING>)",
        f"{name}_outcome(raw_data, doc, coalesce(obstacle, called.error), read_json(called.reply))",
    )
    _create_temp_function(
        spark,
        f"{name}_checked(raw_data STRING, doc VARIANT, obstacle STRING)",
        f"""{name}_answered(raw_data, doc, obstacle, {name}_model(if(obstacle IS NULL, format_string(
            {sql_literal(to_format_pattern(prompt_template.template, 3))},
            {sql_literal(product)},
            to_json(doc:lead_data),
            if(schema_of_variant(doc:context) = 'STRING', to_json(doc:context), NULL)), NULL)))""",
    )
    _create_temp_function(
        spark,
        f"{name}_parsed(raw_data STRING, doc VARIANT)",
        f"""{name}_checked(raw_data, doc, CASE
            WHEN doc IS NULL THEN 'broken_json'
            WHEN doc:lead_data IS NULL THEN 'passthrough'
            WHEN try_cast(doc:lead_data AS STRUCT<>) IS NULL THEN 'lead_not_object'
            WHEN doc:context IS NULL THEN 'no_context'
        END)""",
    )
    _create_temp_function(
        spark,
        f"{name}_result(raw_data STRING)",
        f"{name}_parsed(raw_data, read_json(clean_text(raw_data)))",
    )
    _create_temp_function(
        spark, f"{name}(raw_data STRING)", f"{name}_result(raw_data).payload"
    )


def register_step(
    spark: SparkSession, name: str, agent: Agent, messages: DataFrame | str
) -> None:
    """Run the agent on a DataFrame or table and register the materialized results as the temp view ``name``.

    Querying the view makes no model calls. Only ``raw_data`` is required; a missing ``message_id`` is generated.
    """
    messages = spark.table(messages) if isinstance(messages, str) else messages
    defaults = {
        "message_id": F.monotonically_increasing_id(),
        "produced_at": F.current_timestamp(),
    }
    missing_columns = {
        column: value
        for column, value in defaults.items()
        if column not in messages.columns
    }
    messages = (
        pinned(messages.withColumns(missing_columns)) if missing_columns else messages
    )
    agent.process(messages, settled=True).createOrReplaceTempView(
        validate_sql_name(name)
    )


class SqlStepRunner:
    """Run SQL statements that call agents as table functions: ``name(TABLE(input))``, on a table or any query.

    Calls are executed eagerly, innermost first, and the statement then reads their materialized results. An input
    can therefore be another call or any table or view, but not a CTE defined outside the call.
    """

    def __init__(self, spark: SparkSession, steps: Mapping[str, Agent]):
        self._spark = prepare(spark)
        self._steps = {name.lower(): agent for name, agent in steps.items()}

    def apply(self, step: str, query: str, view: str) -> None:
        """Run a step on a query, passed to Spark unchanged, and register the materialized results as ``view``."""
        register_step(
            self._spark, view, self._steps[step.lower()], self._spark.sql(query)
        )

    def sql(self, statement: str) -> DataFrame:
        paren_stack = []
        for token in _SQL_TOKEN_PATTERN.finditer(statement):
            if token["opens"]:
                paren_stack.append(token)
            elif token["closes"] and paren_stack:
                call = paren_stack.pop()
                if agent := self._steps.get((call["function"] or "").lower()):
                    view = f"{call['function']}_{unique_name()}"
                    table_arg = statement[call.end() : token.start()].lstrip()[
                        len("TABLE") :
                    ]
                    register_step(
                        self._spark,
                        view,
                        agent,
                        self._spark.sql(f"SELECT * FROM {table_arg}"),
                    )
                    return self.sql(
                        f"{statement[: call.start()]}{view} {statement[token.end() :]}"
                    )
        return self._spark.sql(statement)


def build_lead_step_runner(spark: SparkSession, chain: LeadChain) -> SqlStepRunner:
    """Build a runner exposing ``research_lead``, ``score_lead``, ``write_outreach`` and ``write_nurture``."""
    register_text_functions(spark)
    return SqlStepRunner(
        spark,
        {
            "research_lead": build_research_step(chain.research),
            "score_lead": replace(chain.scoring, on_error=OnError.CAUSE),
            "write_outreach": build_campaign_step(chain.outreach),
            "write_nurture": build_campaign_step(chain.nurture),
        },
    )


def build_research_step(agent: Agent) -> Agent:
    """Adapt the research agent for SQL: accept ``lead_data`` of any type and return ``failed`` on error."""
    return replace(
        agent,
        obstacle=F.nullif(research_skip_reason(), F.lit("lead_not_object")),
        on_error=OnError.FAILED,
    )


def build_campaign_step(agent: Agent) -> Agent:
    """Adapt the outreach or nurture agent for SQL: return one row per message, with empty text for other routes."""
    skip_reason = F.coalesce(
        research_skip_reason(),
        F.when(~has_key("doc", "lead_evaluation.next_step"), "no_next_step"),
    )
    should_process = skip_reason.isNotNull() | next_step().eqNullSafe(
        ROUTES[agent.name]
    )
    return replace(
        agent,
        takes=should_process,
        declines_others=True,
        obstacle=skip_reason,
        on_error=OnError.CAUSE,
    )

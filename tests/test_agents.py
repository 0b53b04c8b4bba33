"""Tests for agent error handling, the agent runner and the SQL interface. All leads and responses are synthetic."""

import json
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadflow.agents.leads import (
    honouring_opt_outs,
    lead_chain,
    build_outreach_agent,
    build_scoring_agent,
)
from leadflow.agents.spec import Agent, OnError
from leadflow.agents.sql import (
    SqlStepRunner,
    build_campaign_step,
    register_model,
    register_scoring,
    register_step,
)
from leadflow.agents.tools import (
    build_campaign_tools,
    build_posts_tool,
    build_research_tools,
)
from leadflow.models import stand_ins
from leadflow.models.base import Choice, LeadModels, ToolCall
from leadflow.operators.tools import Lookup, Tool, Toolbox
from leadflow.plans.model_usage import model_usage_daily
from leadflow.plans.validation import validate_tool_calls
from leadflow.sources.call_log import CallLog
from leadflow.sources.tables import Tables
from leadflow.sources.topics import ArchiveTopic, FolderTopic
from leadflow.streaming.agent_jobs import (
    agent_call_log,
    lead_research_job,
    lead_scoring_job,
)
from leadflow.streaming.runner import AgentRunner
from leadflow.streaming.table_jobs import (
    email_campaigns_table_job,
    lead_research_table_job,
    lead_scoring_table_job,
)
from tests.brute_force.agents import expected_research_calls
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_messages_df,
    lead,
    message,
    collect_rows,
)

RESEARCHED_LEAD = json.dumps({"lead_data": {"name": "Ada"}, "context": "Promising."})


def make_echo_agent(model, **overrides):
    agent_kwargs = {"name": "echo", "source": "in", "handoffs": ["out"], **overrides}
    return Agent(
        system="Repeat this.", model=model, prompt=F.col("raw_data"), **agent_kwargs
    )


def collect_raw_data_by_id(messages_df):
    return dict(messages_df.select("message_id", "raw_data").collect())


@pytest.fixture
def shouting(call_log):
    """Return a model that uppercases its prompt and raises if the prompt is 'bad'."""

    def respond(request):
        if request.turns[1]["content"] == "bad":
            raise ConnectionError("overloaded")
        return request.turns[1]["content"].upper()

    return call_log.model(respond)


@pytest.fixture
def topics(folder):
    return {
        name: FolderTopic(folder / name) for name in ("in", "out", "audit", "failures")
    }


@pytest.mark.parametrize(
    ("policy", "text"),
    [
        (OnError.ORIGINAL, "bad"),
        (OnError.FAILED, "failed"),
        (OnError.CAUSE, "ConnectionError: overloaded"),
        (OnError.CODE, "ConnectionError"),
    ],
)
def test_error_policy_determines_failure_payload(spark, shouting, policy, text):
    result_df = make_echo_agent(shouting, on_error=policy).process(
        create_messages_df(spark, message(1, "good"), message(2, "bad"))
    )
    assert collect_raw_data_by_id(result_df) == {1: "GOOD", 2: text}


def test_scoring_timeout_forwards_original_message(spark, call_log):
    model = call_log.model(lambda request: time.sleep(3))
    assert build_scoring_agent(model).model.timeout == 30
    result_df = build_scoring_agent(model, timeout=0.5).process(
        create_messages_df(spark, message(1, RESEARCHED_LEAD))
    )
    assert collect_rows(result_df.select("raw_data", "status", "cause")) == [
        (RESEARCHED_LEAD, "error", "no reply within 0.5 s")
    ]


@pytest.mark.parametrize(
    ("repairs", "cause"), [(False, "reply_not_json"), (True, None)]
)
def test_code_fenced_response_is_accepted_only_with_repair_enabled(
    spark, call_log, repairs, cause
):
    agent = replace(
        build_scoring_agent(
            call_log.model(lambda request: '```json\n{"score": "5"}\n```')
        ),
        repairs_replies=repairs,
    )
    assert collect_rows(
        agent.process(create_messages_df(spark, message(1, RESEARCHED_LEAD))).select(
            "cause"
        )
    ) == [(cause,)]


def test_model_is_called_only_for_leads_matching_route(spark, call_log, empty):
    agent = build_outreach_agent(
        call_log.model(lambda request: "{}"),
        Toolbox([build_posts_tool(Tables(spark, empty.folder))]),
    )
    steps = ["Actively Engage", "actively engage", "Nurture", "Disqualify", None]
    result_df = agent.process(
        create_messages_df(
            spark,
            *[lead(i, step=step) for i, step in enumerate(steps)],
            message(9, "{"),
        )
    )
    assert collect_raw_data_by_id(result_df) == {
        0: '{"campaign_type":"Actively Engage","emails":[{}]}'
    }
    assert [
        [turn["role"] for turn in request["turns"]] for request in call_log.requests
    ] == [
        ["developer", "user"],
        ["developer", "user", "assistant", "user"],
    ]


def test_agent_cannot_call_another_agents_tools(spark, call_log, empty):
    model = call_log.model(
        lambda request: [
            Choice(tool_calls=[ToolCall("1", "get_website", '{"url": "firm.example"}')])
        ]
    )
    chain = lead_chain(
        LeadModels(model, model, model, model),
        build_campaign_tools(Tables(spark, empty.folder)),
    )
    assert collect_rows(
        chain.research.process(create_messages_df(spark, lead(1))).select("cause")
    ) == [("unknown_tool: get_website",)]
    assert [tool["name"] for tool in call_log.requests[0]["tools"]] == [
        "get_crm",
        "get_profile",
    ]


def test_invalid_agent_config_is_rejected_before_streams_start(
    spark, shouting, topics, folder
):
    with pytest.raises(ValueError, match="more than once: echo"):
        AgentRunner(
            [make_echo_agent(shouting), make_echo_agent(shouting, handoffs=["audit"])],
            topics,
            folder,
        )
    with pytest.raises(ValueError, match="not declared: elsewhere"):
        AgentRunner([make_echo_agent(shouting, handoffs=["elsewhere"])], topics, folder)
    with pytest.raises(ValueError, match="names a topic twice"):
        make_echo_agent(shouting, handoffs=["out", "in"])
    assert not spark.streams.active


def test_single_call_fans_out_and_failures_go_to_dead_letter_topic(
    spark, shouting, call_log, topics, folder
):
    topics["in"].publish(
        create_messages_df(spark, message(1, "good"), message(2, "bad")), "first"
    )
    agent = make_echo_agent(
        shouting, handoffs=["out", "audit"], dead_letters="failures"
    )
    AgentRunner([agent], topics, folder / "checkpoints").catch_up()
    assert [collect_raw_data_by_id(topics[name].read()) for name in agent.outputs] == [
        {1: "GOOD"},
        {1: "GOOD"},
        {2: "bad"},
    ]
    assert call_log.prompts == ["bad", "good"]


def test_messages_are_delivered_exactly_once_after_crash_between_handoffs(
    spark, shouting, call_log, topics, folder
):
    agents = [make_echo_agent(shouting, handoffs=["out", "audit"])]
    topics["in"].publish(create_messages_df(spark, message(1, "one")), "first")
    with pytest.raises(StreamingQueryException, match="cannot be published to"):
        AgentRunner(
            agents,
            {**topics, "audit": ArchiveTopic(folder / "audit")},
            folder / "checkpoints",
        ).catch_up()
    assert (topics["out"].read().count(), topics["audit"].read().count()) == (1, 0)

    topics["in"].publish(create_messages_df(spark, message(2, "two")), "second")
    AgentRunner(agents, topics, folder / "checkpoints").catch_up()
    for name in ("out", "audit"):
        assert sorted(collect_rows(topics[name].read().select("raw_data"))) == [
            ("ONE",),
            ("TWO",),
        ]
    assert call_log.prompts == ["one", "two"]


def test_running_agents_process_messages_published_after_startup(
    spark, shouting, topics, folder
):
    agents = [
        make_echo_agent(shouting),
        make_echo_agent(shouting, name="again", source="out", handoffs=["audit"]),
    ]
    queries = AgentRunner(agents, topics, folder / "checkpoints").start(
        {"processingTime": "100 milliseconds"}
    )
    try:
        topics["in"].publish(create_messages_df(spark, message(1, "live")), "first")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_raw_data_by_id(topics["audit"].read()) == {1: "LIVE"}


@pytest.mark.parametrize("job", [lead_scoring_job, lead_scoring_table_job])
def test_rerun_with_same_output_dir_does_not_repeat_model_calls(
    spark, call_log, make_tables, folder, job
):
    tables = make_tables(researched_leads=[message(1, RESEARCHED_LEAD)])
    model = call_log.model(lambda request: '{"score": "5"}')
    for _ in range(2):
        assert collect_rows(
            job(spark, tables.folder, model, folder.path).select("score")
        ) == [(5,)]
    assert len(call_log.requests) == 1


def test_registered_model_is_callable_from_sql(spark, shouting, call_log):
    register_model(spark, "shout", shouting)
    result_df = spark.sql(
        "SELECT answer.* FROM (SELECT shout(text) AS answer FROM VALUES 'good', 'bad', NULL AS rows(text))"
    )
    assert sorted(collect_rows(result_df)) == [
        ("error", None, "ConnectionError: overloaded"),
        ("ok", "GOOD", None),
        ("skipped", None, None),
    ]
    assert call_log.prompts == ["bad", "good"]


def test_sql_scoring_calls_model_once_and_matches_agent(spark, call_log):
    model = call_log.model(lambda request: '{"score": "5"}')
    product = "O'Brien's ${HOME} \\ 100%s"
    messages_df = create_messages_df(
        spark, message(1, RESEARCHED_LEAD), message(2, {"heartbeat": 1})
    )
    register_scoring(spark, model, "score_it", product)
    sql_results = collect_raw_data_by_id(
        messages_df.selectExpr("message_id", "score_it(raw_data) AS raw_data")
    )
    assert sql_results == collect_raw_data_by_id(
        build_scoring_agent(model, product).process(messages_df)
    )
    sql_request, agent_request = call_log.requests
    assert sql_request == agent_request


@pytest.mark.parametrize("echo", [True, False])
def test_messages_are_printed_only_with_echo_enabled(
    spark, shouting, topics, folder, monkeypatch, capsys, echo
):
    # Run foreach on the driver instead of the executors so that its output can be captured.
    monkeypatch.setattr(
        type(spark.range(0)), "foreach", lambda df, func: list(map(func, df.collect()))
    )
    topics["in"].publish(
        create_messages_df(spark, message(1, "one"), message(2, "two")), "first"
    )
    AgentRunner(
        [make_echo_agent(shouting)], topics, folder / "checkpoints", echo
    ).catch_up()
    assert capsys.readouterr().out.split() == ["one", "two"] * echo


@pytest.mark.parametrize(
    ("job", "table", "models"),
    [
        (lead_research_table_job, "incoming_leads", 1),
        (email_campaigns_table_job, "scored_leads", 2),
    ],
)
def test_table_job_with_tools_processes_only_new_messages_on_resume(
    spark, call_log, empty, tmp_path, job, table, models
):
    for table_path in Path(empty.folder).iterdir():
        if table_path.stem != table:
            (tmp_path / table_path.name).symlink_to(table_path)
    model = call_log.model(lambda request: "{}")
    databases = spark.catalog.listDatabases()
    for message_id in (1, 2):
        create_messages_df(spark, lead(message_id, step="Nurture")).write.parquet(
            f"{tmp_path}/{table}.parquet", mode="append"
        )
        result_df = job(spark, str(tmp_path), *[model] * models, f"{tmp_path}/output")
    assert sorted(collect_rows(result_df.select("message_id", "status"))) == [
        (1, "ok"),
        (2, "ok"),
    ]
    assert len(call_log.requests) == 4 and spark.catalog.listDatabases() == databases


def test_restart_reuses_lookup_tables_from_previous_run(
    spark, shouting, topics, folder
):
    def run_agent(message_id, build_table):
        tool = Tool(
            "get", "", [], [], [Lookup("all", lambda _: F.lit("k"), build_table)]
        )
        topics["in"].publish(
            create_messages_df(spark, message(message_id, "text")), f"wave-{message_id}"
        )
        AgentRunner(
            [make_echo_agent(shouting, tools=Toolbox([tool], timedelta(hours=1)))],
            topics,
            folder,
        ).catch_up()

    run_agent(1, lambda: spark.sql("SELECT 'k' AS key, '1' AS value"))
    run_agent(2, lambda: pytest.fail("the tables were built again"))
    assert collect_raw_data_by_id(topics["out"].read()) == {1: "TEXT", 2: "TEXT"}


def test_calls_per_batch_controls_micro_batch_size(spark, shouting, topics, folder):
    for message_id in range(3):
        topics["in"].publish(
            create_messages_df(spark, message(message_id, "text")), f"wave-{message_id}"
        )
    agent = make_echo_agent(
        replace(shouting, calls_per_batch=1), handoffs=["out", "audit"]
    )
    AgentRunner([agent], topics, folder).catch_up()
    assert len(topics["out"].table.deliveries()) == 3
    assert (folder / "echo/outbox").children() == []


def test_routing_filter_is_applied_before_first_shuffle(spark, shouting):
    agent = make_echo_agent(shouting, takes=F.col("raw_data") == "mine")
    plan = get_final_plan(
        agent.process(
            create_messages_df(spark, message(1, "mine"), message(2, "other"))
        )
    )
    assert plan.rindex("Exchange") < plan.index("= mine")


def test_declined_messages_are_not_shuffled_or_materialized(spark, call_log, empty):
    agent = build_campaign_step(
        build_outreach_agent(
            call_log.model(lambda request: "{}"),
            build_research_tools(Tables(spark, empty.folder)),
        )
    )
    result_df = agent.process(
        create_messages_df(
            spark, lead(1, step="Actively Engage"), lead(2, step="Nurture")
        ),
        settled=True,
    )
    assert sorted(collect_rows(result_df.select("message_id", "status"))) == [
        (1, "ok"),
        (2, "declined"),
    ]
    assert "Exchange" not in get_final_plan(
        result_df
    ) and "Union" not in get_final_plan(result_df.where("raw_data <> ''"))


def test_opt_out_filter_skips_model_calls_for_unsubscribed_leads(
    spark, call_log, make_tables
):
    opt_out = {
        "activity_id": 1,
        "revision": 1,
        "is_deleted": False,
        "activity_type": "unsubscribe",
    }
    tables = make_tables(crm_activities=[{**opt_out, "email": " LEAD1@firm.example"}])
    agent = build_outreach_agent(
        call_log.model(lambda request: "{}"),
        build_research_tools(Tables(spark, tables.folder)),
    )
    leads_df = create_messages_df(
        spark, *[lead(message_id, step="Actively Engage") for message_id in (1, 2)]
    )
    assert collect_raw_data_by_id(
        honouring_opt_outs(agent).process(leads_df)
    ).keys() == {2}
    assert len(call_log.requests) == 2
    assert collect_raw_data_by_id(agent.process(leads_df)).keys() == {1, 2}


def test_rereading_step_does_not_repeat_model_calls(spark, shouting, call_log):
    register_step(
        spark,
        "shouted",
        make_echo_agent(shouting),
        create_messages_df(spark, message(1, "one")),
    )
    assert [collect_raw_data_by_id(spark.table("shouted")) for _ in range(2)] == [
        {1: "ONE"}
    ] * 2
    assert call_log.prompts == ["one"]


def test_sql_steps_support_subqueries_and_nesting_and_ignore_string_literals(
    spark, shouting, call_log
):
    result_df = SqlStepRunner(spark, {"shout": make_echo_agent(shouting)}).sql(
        """SELECT raw_data, 'shout(TABLE(x))' -- shout(TABLE(y))
        FROM Shout(TABLE(shout (table (SELECT concat('a', ')') AS raw_data))))"""
    )
    assert (
        collect_rows(result_df)
        == collect_rows(result_df)
        == [("A)", "shout(TABLE(x))")]
    )
    assert call_log.prompts == ["A)", "a)"]


@pytest.mark.parametrize("data", ["sample", "odd", "empty"], indirect=True)
def test_call_log_records_every_call_and_feeds_reports(spark, data, folder):
    log_df = agent_call_log(spark, data.folder, output_dir=folder.path)
    expected = list(expected_research_calls(data))
    assert_same_rows(log_df.drop("call_id", "started_at", "latency_ms"), expected)
    assert log_df.where("started_at <= now() AND latency_ms >= 0").select(
        "call_id"
    ).distinct().count() == len(expected)

    daily_usage = model_usage_daily(spark, folder.path).collect()
    assert sum(row.calls for row in daily_usage) == len(expected)
    assert sum(row.failed_calls for row in daily_usage) == sum(
        call[2] == 429 for call in expected
    )
    assert sum(row.prompt_tokens for row in daily_usage) == sum(
        call[3] or 0 for call in expected
    )
    validation_results = validate_tool_calls(spark, folder.path).collect()
    assert sum(row.requests for row in validation_results) == 2 * sum(
        call[6] is not None for call in expected
    )


def test_call_logging_does_not_change_published_messages(spark, odd, folder):
    model = stand_ins.stand_in(stand_ins.faulty_research)
    agent_call_log(spark, odd.folder, model, folder.path)
    baseline_df = lead_research_job(spark, odd.folder, model).selectExpr(
        "message_id", "payload AS raw_data"
    )
    assert collect_raw_data_by_id(
        FolderTopic(folder / "topics/lead_ingestion_output").read()
    ) == collect_raw_data_by_id(baseline_df)


def test_calls_are_logged_exactly_once_after_crash_before_publish(
    spark, shouting, call_log, topics, folder
):
    agents = [make_echo_agent(shouting)]
    log = CallLog(folder)
    topics["in"].publish(
        create_messages_df(spark, message(1, "good"), message(2, "bad")), "first"
    )
    with pytest.raises(StreamingQueryException, match="cannot be published to"):
        AgentRunner(
            agents,
            {**topics, "out": ArchiveTopic(folder / "out")},
            folder,
            call_log=log,
        ).catch_up()
    AgentRunner(agents, topics, folder, call_log=log).catch_up()
    calls_df = log.read().selectExpr(
        "message_id", "call_round", "http_status", "choices.content", "tool_results"
    )
    assert sorted(collect_rows(calls_df)) == [
        (1, 1, 200, ["GOOD"], None),
        (2, 1, None, None, None),
    ]
    assert call_log.prompts == ["bad", "good"] and topics["out"].read().count() == 2

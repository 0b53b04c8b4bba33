"""Test that Python workers buffer few conversations regardless of partition size. Leads and replies are synthetic."""

import gc
import json
import weakref

import pyarrow as pa
import pytest

from leadflow.agents.leads import build_outreach_agent, build_research_agent
from leadflow.agents.sql import build_campaign_step, build_research_step
from leadflow.agents.tools import build_crm_tool, build_paginated_crm_tool
from leadflow.functions.documents import get_string
from leadflow.models.base import Choice, Model, ToolCall
from leadflow.operators.conversation import run_tool_loop
from leadflow.operators.frames import empty_dataframe
from leadflow.operators.tools import Lookup, Tool, Toolbox
from leadflow.sources.tables import Tables
from tests.support import create_messages_df, lead

NUM_LEADS = 1500
LONG_TEXT = "x" * 20_000


@pytest.fixture
def leads(spark):
    return create_messages_df(
        spark, *[lead(i, step="Actively Engage") for i in range(NUM_LEADS)]
    )


@pytest.fixture
def counting():
    """Return a model that calls one tool, then reports how many of its earlier replies are still in worker memory."""

    def connect():
        live_replies = weakref.WeakValueDictionary()

        class Reply(str):
            pass

        def handle_request(request):
            if len(request.turns) == 2:
                tool = request.tools[0]
                arguments = json.dumps(
                    dict.fromkeys(tool["parameters"]["required"], "1")
                )
                return [Choice(tool_calls=[ToolCall("1", tool["name"], arguments)])]
            reply = Reply(len(live_replies))
            live_replies[id(reply)] = reply
            return reply

        return handle_request

    return Model("counting", "counting-1", connect, max_in_flight=2, max_tasks=1)


def weighing(tool_rounds):
    """Return a model that makes ``tool_rounds`` tool calls, then reports its worker's max Arrow array size in bytes."""

    def connect():
        sizes = []

        def handle_request(request):
            if sum(turn["role"] == "tool" for turn in request.turns) < tool_rounds:
                tool = request.tools[0]
                arguments = json.dumps(
                    dict.fromkeys(tool["parameters"]["required"], "1")
                )
                return [Choice(tool_calls=[ToolCall("1", tool["name"], arguments)])]
            if not sizes:
                sizes.extend(
                    obj.nbytes
                    for obj in gc.get_objects()
                    if type(obj) is pa.StructArray
                )
            return str(max(sizes))

        return handle_request

    return Model("weighing", "weighing-1", connect, max_in_flight=1, max_tasks=1)


def assert_batch_sizes_bounded(sizes):
    assert (
        len(sizes) == NUM_LEADS
        and len(LONG_TEXT) < max(map(int, sizes)) < NUM_LEADS * len(LONG_TEXT) / 10
    )


def assert_buffered_rows_bounded(counts):
    assert len(counts) == NUM_LEADS and max(map(int, counts)) < NUM_LEADS / 5


def test_campaign_step_emits_replies_incrementally(spark, empty, leads, counting):
    step = build_campaign_step(
        build_outreach_agent(
            counting, Toolbox([build_crm_tool(Tables(spark, empty.folder))])
        )
    )
    assert_buffered_rows_bounded(
        [json.loads(row.raw_data)["emails"][0] for row in step.process(leads).collect()]
    )


def test_research_step_emits_replies_incrementally(spark, empty, leads, counting):
    step = build_research_step(
        build_research_agent(
            counting, Toolbox([build_crm_tool(Tables(spark, empty.folder))])
        )
    )
    assert_buffered_rows_bounded(
        [json.loads(row.raw_data)["context"] for row in step.process(leads).collect()]
    )


def test_tool_loop_emits_replies_incrementally_in_later_rounds(
    spark, empty, leads, counting
):
    tools = Toolbox(
        [build_paginated_crm_tool(Tables(spark, empty.folder), page_size=3)]
    )
    assert_buffered_rows_bounded(
        [
            row.reply
            for row in run_tool_loop(
                leads, counting, leads.raw_data, tools, 4
            ).collect()
        ]
    )


def test_research_step_bounds_arrow_batch_size_for_large_forms(spark, empty):
    leads = create_messages_df(
        spark, *[lead(i, project_description=LONG_TEXT) for i in range(NUM_LEADS)]
    )
    step = build_research_step(
        build_research_agent(
            weighing(1), Toolbox([build_crm_tool(Tables(spark, empty.folder))])
        )
    )
    assert_batch_sizes_bounded(
        [json.loads(row.raw_data)["context"] for row in step.process(leads).collect()]
    )


def test_tool_loop_bounds_arrow_batch_size_as_conversations_grow(spark, leads):
    empty_pages_df = empty_dataframe(spark, "key string, value string")
    page_lookup = Lookup(
        "page",
        lambda arguments: get_string(arguments, "number"),
        lambda: empty_pages_df,
        default=LONG_TEXT,
    )
    tools = Toolbox(
        [Tool("get_page", "One long page.", ["number"], ["number"], [page_lookup])]
    )
    results = (
        run_tool_loop(leads, weighing(2), leads.raw_data, tools, 4)
        .select("tool_rounds", "reply")
        .collect()
    )
    assert {row.tool_rounds for row in results} == {2}
    assert_batch_sizes_bounded([row.reply for row in results])

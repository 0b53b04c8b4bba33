"""Tests for model inference with and without tools, verified at the client. All prompts and replies are synthetic."""

import json
import os
import threading
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from leadflow.functions.documents import get_string
from leadflow.models.base import Choice, Model, ToolCall
from leadflow.operators.cache import ReplyCache
from leadflow.operators.conversation import run_tool_loop, predict_with_tools
from leadflow.operators.inference import BATCH_BYTES_SETTING, predict, task_count
from leadflow.operators.retries import predict_with_retries
from leadflow.operators.summary_tree import summarize
from leadflow.operators.tools import Lookup, Tool, Toolbox
from leadflow.session import overridden
from tests.support import create_messages_df, message, collect_rows


def prompts(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "prompt string").coalesce(
        1
    )


def collect_by_prompt(df, *columns):
    return {row[0]: row[1:] for row in collect_rows(df.select("prompt", *columns))}


@pytest.fixture
def colours(spark):
    """A toolbox with one tool backed by two lookups, the second of which has a default value."""

    def make_lookup(name, value, default=None):
        lookup_df = spark.createDataFrame(
            [("sky", json.dumps(value))], "key string, value string"
        )
        return Lookup(
            name,
            lambda arguments: get_string(arguments, "thing"),
            lambda: lookup_df,
            default,
        )

    lookups = [make_lookup("colour", "deep\nblue"), make_lookup("shades", 3, default=0)]
    return Toolbox(
        [Tool("get_colour", "The colour of a thing.", ["thing"], ["thing"], lookups)]
    )


def test_client_is_opened_once_per_task_and_receives_request_limits(spark, call_log):
    model = call_log.model(lambda request: "fine", system="Be brief.")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        rows = collect_rows(
            predict(spark.range(0, 40, 1, 2), model, F.col("id").cast("string")).where(
                "reply = 'fine'"
            )
        )
    assert len(rows) == len(call_log.requests) == 40
    assert call_log.events.count("opened") == call_log.events.count("closed") == 2
    assert {
        "model_id": "noted-1",
        "turns": [
            {"role": "developer", "content": "Be brief."},
            {"role": "user", "content": "7"},
        ],
        "tools": [],
        "max_output_tokens": 2048,
        "timeout": 90,
    } in call_log.requests


def test_slow_call_does_not_block_next_batch(spark):
    def connect():
        last_prompt_received = threading.Event()

        def respond(request):
            prompt = request.turns[1]["content"]
            if prompt == "17":
                last_prompt_received.set()
            return (
                prompt if prompt != "2" or last_prompt_received.wait(10) else "held up"
            )

        return respond

    prompt = F.expr("if(id IN (2, 3, 11, 17), string(id), NULL)")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        rows = predict(
            spark.range(0, 30, 1, 1), Model("waiting", "waiting-1", connect), prompt
        ).collect()
    assert [(row.id, row.status, row.reply) for row in rows] == [
        (i, "ok", str(i)) if i in (2, 3, 11, 17) else (i, "skipped", None)
        for i in range(30)
    ]


def test_predict_preserves_session_batch_size_limit(spark, call_log):
    with overridden(spark, {BATCH_BYTES_SETTING: "1b"}):
        result = predict(
            prompts(spark, "a", None, "b"),
            call_log.model(lambda request: "fine"),
            F.col("prompt"),
        )
        assert collect_by_prompt(result, "reply") == {
            "a": ("fine",),
            None: (None,),
            "b": ("fine",),
        }
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1b"


def test_failed_call_or_malformed_response_affects_only_its_row(spark, call_log):
    def respond(request):
        return {
            "": lambda: [],
            "choices": lambda: [Choice("a"), Choice(None), Choice("c")],
            "raises": lambda: 1 / 0,
            "slow": lambda: time.sleep(3),
            "number": lambda: [Choice(5)],
            "surrogate": lambda: "é\ud800",
        }[request.turns[1]["content"]]()

    expected = {
        None: ("skipped", None),
        "": ("ok", ""),
        "choices": ("ok", "a\n\nc"),
        "raises": ("error", None),
        "slow": ("timeout", None),
        "number": ("error", None),
        "surrogate": ("ok", "é?"),
    }
    result = predict(
        prompts(spark, *expected), call_log.model(respond, timeout=1), F.col("prompt")
    )
    assert collect_by_prompt(result, "status", "reply") == expected


def test_replies_stay_aligned_with_rows_across_long_runs_of_null_prompts(
    spark, call_log
):
    model = call_log.model(lambda request: request.turns[1]["content"], max_in_flight=2)
    prompt = F.expr("if(id % 7 > 0 AND id % 1000 < 400, string(id), NULL)")
    assert collect_rows(
        predict(spark.range(0, 2000, 1, 1), model, prompt).select("id", "reply")
    ) == [(i, str(i) if i % 7 and i % 1000 < 400 else None) for i in range(2000)]


def test_task_count_scales_with_call_count(spark, call_log):
    cores = spark.sparkContext.defaultParallelism
    model = call_log.model(str, calls_per_task=100)
    assert task_count(spark, model, 0) == task_count(spark, model, 10) == 1
    assert task_count(spark, model, 100 * cores) == cores
    assert task_count(spark, model, 100 * cores + 1) == 2 * cores
    assert task_count(spark, replace(model, max_tasks=3), 10**9) == 3


@pytest.mark.parametrize("repeat_prompt", [False, True])
def test_second_call_includes_each_choice_followed_by_its_tool_results(
    spark, call_log, colours, repeat_prompt
):
    sky, sea = (
        ToolCall(thing, "get_colour", json.dumps({"thing": thing}))
        for thing in ("sky", "sea")
    )

    def respond(request):
        if len(request.turns) == 2:
            return [
                Choice(None, "tool_calls", [sea, sky]),
                Choice("also", "tool_calls", [sky]),
            ]
        return [Choice("done", "tool_calls", [sea])]

    result = predict_with_tools(
        prompts(spark, "ask"),
        call_log.model(respond),
        F.col("prompt"),
        colours,
        repeat_prompt,
    )
    assert collect_rows(result) == [("ask", "ok", "done", None)]
    first, second = call_log.requests
    user_turn = {"role": "user", "content": "ask"}
    sky_result_turn = {
        "role": "tool",
        "tool_call_id": "sky",
        "content": '{"colour":"deep\\nblue","shades":3}',
    }
    assert first["tools"] == second["tools"] == colours.declarations()
    assert second["turns"][1:] == [
        user_turn,
        {
            "role": "assistant",
            "content": None,
            "tool_calls": [sea._asdict(), sky._asdict()],
        },
        {
            "role": "tool",
            "tool_call_id": "sea",
            "content": '{"colour":null,"shades":0}',
        },
        sky_result_turn,
        {"role": "assistant", "content": "also", "tool_calls": [sky._asdict()]},
        sky_result_turn,
        *[user_turn] * repeat_prompt,
    ]


def test_failed_request_ends_only_its_own_conversation(spark, call_log, colours):
    def respond(request):
        name, _, arguments = request.turns[1]["content"].partition(" ")
        if name == "raise":
            raise ConnectionError("overloaded")
        return (
            "done"
            if len(request.turns) > 2 or not name
            else [Choice(tool_calls=[ToolCall("1", name, arguments)])]
        )

    expected = {
        'get_colour {"thing": "sky"}': ("ok", None),
        "": ("ok", None),
        'get_colour {"thing": 5}': ("error", "bad_arguments: get_colour"),
        "get_colour {broken": ("error", "bad_arguments: get_colour"),
        "get_weather {}": ("error", "unknown_tool: get_weather"),
        "raise": ("error", "ConnectionError: overloaded"),
        None: ("skipped", None),
    }
    result = predict_with_tools(
        prompts(spark, *expected), call_log.model(respond), F.col("prompt"), colours
    )
    assert collect_by_prompt(result, "status", "error") == expected
    assert len(call_log.requests) == 6 + 2


def test_worker_crash_in_second_call_does_not_repeat_first_call(
    spark, call_log, colours, tmp_path
):
    crash_marker = tmp_path / "lost"

    def respond(request):
        if len(request.turns) == 2:
            return [
                Choice(tool_calls=[ToolCall("1", "get_colour", '{"thing": "sky"}')])
            ]
        if not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return request.turns[1]["content"].upper()

    result = predict_with_tools(
        prompts(spark, *"abc"), call_log.model(respond), F.col("prompt"), colours
    )
    assert collect_by_prompt(result, "reply") == {"a": ("A",), "b": ("B",), "c": ("C",)}
    assert crash_marker.exists()
    assert sum(len(request["turns"]) == 2 for request in call_log.requests) == 3


def test_tool_loop_runs_until_final_reply_or_round_limit(spark, call_log, colours):
    def respond(request):
        completed_rounds = sum(turn["role"] == "tool" for turn in request.turns)
        if completed_rounds == int(request.turns[1]["content"]):
            return "done"
        return [
            Choice(
                tool_calls=[
                    ToolCall(str(completed_rounds), "get_colour", '{"thing": "sky"}')
                ]
            )
        ]

    result = run_tool_loop(
        prompts(spark, "0", "1", "2", "3"),
        call_log.model(respond),
        F.col("prompt"),
        colours,
        2,
    )
    assert collect_by_prompt(
        result, "status", "tool_rounds", F.size("tool_results")
    ) == {
        "0": ("ok", 0, 0),
        "1": ("ok", 1, 1),
        "2": ("ok", 2, 2),
        "3": ("round_limit", 2, 2),
    }
    assert Counter(call_log.prompts) == {"0": 1, "1": 2, "2": 3, "3": 3}


@pytest.mark.parametrize(
    ("keep_for", "builds"), [(timedelta(hours=1), 1), (timedelta(0), 5)]
)
def test_lookup_tables_are_rebuilt_only_after_ttl_expires(
    spark, monkeypatch, keep_for, builds
):
    monkeypatch.setattr("leadflow.operators.tools._GRACE", timedelta(0))
    build_calls = []

    def build_table():
        build_calls.append(True)
        return spark.sql(f"SELECT 'k' AS key, '{len(build_calls)}' AS value")

    tools = Toolbox(
        [Tool("get", "", [], [], [Lookup("build", lambda _: F.lit("k"), build_table)])],
        keep_for,
    )
    for _ in range(5):
        tools.prepare()
    requests = F.expr("array(struct('1' AS id, 'get' AS name, '{}' AS arguments))")
    assert collect_rows(
        tools.serve(spark.range(1).toDF("row"), "row", requests, 1)
    ) == [(0, [f'{{"build":{builds}}}'], None)]


def test_cache_calls_model_once_per_prompt_and_does_not_store_failures(
    spark, call_log, folder
):
    model = call_log.model(lambda request: str(10 // int(request.turns[1]["content"])))

    def run(model, *texts):
        return collect_by_prompt(
            ReplyCache(folder, model).predict(prompts(spark, *texts), F.col("prompt")),
            "reply",
            "from_cache",
        )

    assert run(model, "1", "1", "0", None) == {
        "1": ("10", False),
        "0": (None, False),
        None: (None, None),
    }
    assert run(model, "1", "2", "0") == {
        "1": ("10", True),
        "2": ("5", False),
        "0": (None, False),
    }
    assert call_log.prompts == ["0", "0", "1", "2"]
    assert ReplyCache(folder, model).entries().count() == 2
    assert run(replace(model, system="Other instructions."), "1") == {
        "1": ("10", False)
    }


def test_retries_skip_successful_rows_and_dead_letters_keep_raw_data(
    spark, call_log, folder
):
    def respond(request):
        required_attempts, attempt = request.turns[1]["content"].split()
        if attempt < required_attempts:
            raise ConnectionError("overloaded")
        return attempt

    messages_df = create_messages_df(
        spark, message(1, "1"), message(2, "2"), message(3, "9"), message(4, None)
    )
    prompt = F.concat("raw_data", F.lit(" "), "attempt")
    result = predict_with_retries(
        messages_df, call_log.model(respond), prompt, folder, max_passes=2
    )
    assert sorted(
        collect_rows(
            result.select("message_id", "raw_data", "output", "status", "attempts")
        )
    ) == [
        (1, "1", "data", "ok", 1),
        (2, "2", "data", "ok", 2),
        (3, "9", "dead_letter", "exhausted", 2),
        (4, None, "dead_letter", "rejected", 0),
    ]
    assert call_log.prompts == ["1 1", "2 1", "2 2", "9 1", "9 2"]


def test_summary_covers_all_texts_in_order_or_is_null_on_failure(spark, call_log):
    def respond(request):
        if "!" in request.turns[1]["content"]:
            raise ConnectionError("overloaded")
        return "(" + request.turns[1]["content"].replace("\n", "") + ")"

    rows = [
        (key, position, text)
        for key in ("abcde", "ab!", "a")
        for position, text in enumerate(key)
    ]
    df = spark.createDataFrame(rows, "key string, place int, text string")
    assert sorted(
        collect_rows(
            summarize(
                df, "key", "place", F.col("text"), call_log.model(respond), group_size=2
            )
        )
    ) == [
        ("a", 1, 1, 1, "(a)", None),
        ("ab!", 3, 2, 2, None, "ConnectionError: overloaded"),
        ("abcde", 5, 3, 6, "(((ab)(cd))((e)))", None),
    ]

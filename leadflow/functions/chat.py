"""Column expressions for logged model responses, each stored as an array of choices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOOL_CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"
CHOICES_TYPE = (
    f"array<struct<content:string,finish_reason:string,tool_calls:{TOOL_CALLS_TYPE}>>"
)


def coalesce_to_empty_array(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def extract_reply_text(choices: Column) -> Column:
    """Join the content of all choices with newlines, treating null content as an empty string."""
    return F.coalesce(F.array_join(choices["content"], "\n", ""), F.lit(""))


def extract_tool_calls(choices: Column) -> Column:
    """Flatten the tool calls of all choices into one array, preserving order."""
    return coalesce_to_empty_array(F.flatten(F.array_compact(choices["tool_calls"])))


def turn(role: str, content: Column, tool_call_id: Column | None = None) -> Column:
    """Build a chat turn struct. For tool turns, ``tool_call_id`` identifies the originating call."""
    fields = F.struct(F.lit(role), F.lit(tool_call_id), content)
    return fields.cast("struct<role:string,tool_call_id:string,content:string>")


def build_chat_turns(
    choices: Column, get_tool_result: Callable[[Column], Column]
) -> Column:
    """Convert each choice to an assistant turn followed by one tool turn per tool call."""

    def choice_to_turns(choice: Column) -> Column:
        tool_turns = F.transform(
            coalesce_to_empty_array(choice["tool_calls"]),
            lambda call: turn("tool", get_tool_result(call), call["id"]),
        )
        return F.array_prepend(tool_turns, turn("assistant", choice["content"]))

    return F.flatten(F.transform(coalesce_to_empty_array(choices), choice_to_turns))

"""Build and serialize the conversation turns sent to a model client.

Between calls, the turns after the prompt are stored on the row as a JSON ``transcript``. The tool
turns of the latest response are placeholders without content, which the next call fills in.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from leadflow.models.base import Choice


def build_conversation(
    system_prompt: str, prompt: str, history: Sequence[dict], repeat_prompt: bool
) -> list[dict]:
    """Return the system prompt, user prompt and tool call history, optionally repeating the user prompt last."""
    user_turn = {"role": "user", "content": prompt}
    turns = [{"role": "developer", "content": system_prompt}, user_turn, *history]
    return [*turns, user_turn] if repeat_prompt else turns


def to_transcript(history: Sequence[dict], choices: Iterable[Choice]) -> str:
    """Serialize the history and the new choices to JSON, with a placeholder tool turn for each tool call."""
    turns = list(history)
    for choice in choices:
        assistant_turn = {"role": "assistant", "content": choice.content}
        if choice.tool_calls:
            assistant_turn["tool_calls"] = [
                tool_call._asdict() for tool_call in choice.tool_calls
            ]
        turns.append(assistant_turn)
        turns.extend(
            {"role": "tool", "tool_call_id": tool_call.id}
            for tool_call in choice.tool_calls or ()
        )
    return json.dumps(turns)


def from_transcript(transcript: str, results: Iterable[str]) -> list[dict]:
    """Deserialize a transcript and fill its placeholder tool turns with ``results``, in order."""
    turns = json.loads(transcript)
    for turn, result in zip(
        [turn for turn in turns if "content" not in turn], results, strict=True
    ):
        turn["content"] = result
    return turns

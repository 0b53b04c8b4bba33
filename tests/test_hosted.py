"""Tests for the hosted model client using a scripted in-memory transport. The API key and all responses are fake."""

import http.client
import json
import pickle
import socket
import time
from email.utils import formatdate
from unittest.mock import Mock

import pytest

from leadflow.models import hosted
from leadflow.models.base import Choice, Completion, Request, ToolCall
from leadflow.models.hosted import (
    API_KEY_ENV_VAR,
    HttpsTransport,
    ModelServiceError,
    hosted_model,
)
from leadflow.models.turns import from_transcript, to_transcript

URL = "https://model.example/v1/chat/completions?version=1"
API_KEY = "made-up-key"
GREETING_REQUEST = Request("big", [{"role": "user", "content": "Hi"}], [], 2048, 90)
GREETING_RESPONSE = 200, {
    "choices": [{"finish_reason": "stop", "message": {"content": "Hello"}}]
}


class ScriptedTransport:
    """Fake transport that returns the given responses in order, raising any that are exceptions."""

    def __init__(self, *responses):
        self._responses = list(responses)
        self.received = []

    def client(self):
        return hosted_model("big", URL, transport=lambda url: self).connect()

    def post(self, body, headers, timeout):
        self.received.append((json.loads(body), headers))
        response = self._responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response[0], json.dumps(response[1]).encode(), *response[2:]


@pytest.fixture(autouse=True)
def key_and_short_pauses(monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, API_KEY)
    monkeypatch.setattr(hosted, "_FIRST_PAUSE_SECONDS", 0.01)


def test_requests_and_responses_follow_the_chat_protocol():
    tool_call_payload = {
        "id": "1",
        "type": "function",
        "function": {"name": "get_crm", "arguments": "{}"},
    }
    choices = [
        {"finish_reason": "tool_calls", "message": {"tool_calls": [tool_call_payload]}}
    ]
    transport = ScriptedTransport(
        (
            200,
            {"choices": choices, "usage": {"prompt_tokens": 7, "completion_tokens": 3}},
        )
    )
    choice = Choice(None, "tool_calls", [ToolCall("1", "get_crm", "{}")])
    turns = from_transcript(to_transcript([], [choice, Choice(None)]), ["found"])

    assert transport.client()(
        Request("big", turns, [{"name": "get_crm"}], 2048, 90)
    ) == Completion([choice], 7, 3)
    [(body, headers)] = transport.received
    assert headers["Authorization"] == f"Bearer {API_KEY}"
    assert body == {
        "model": "big",
        "max_completion_tokens": 2048,
        "tools": [{"type": "function", "function": {"name": "get_crm"}}],
        "messages": [
            {"role": "assistant", "content": None, "tool_calls": [tool_call_payload]},
            {"role": "tool", "tool_call_id": "1", "content": "found"},
            {"role": "assistant", "content": ""},
        ],
    }


@pytest.mark.parametrize(
    "fault",
    [ConnectionResetError(), socket.gaierror(), http.client.IncompleteRead(b"")],
)
def test_retries_overload_and_network_errors(fault):
    transport = ScriptedTransport(
        (429, "slow down"), fault, (503, ""), GREETING_RESPONSE
    )
    assert transport.client()(GREETING_REQUEST).choices[0].content == "Hello"


@pytest.mark.parametrize(
    "as_header", [str, lambda seconds: formatdate(time.time() + seconds, usegmt=True)]
)
def test_respects_retry_after_or_fails_if_it_exceeds_timeout(monkeypatch, as_header):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    ScriptedTransport((429, "", as_header(20)), GREETING_RESPONSE).client()(
        GREETING_REQUEST
    )
    with pytest.raises(ModelServiceError, match="status 429"):
        ScriptedTransport((429, "", as_header(200)), GREETING_RESPONSE).client()(
            GREETING_REQUEST
        )
    assert delays == [pytest.approx(20, abs=1.5)]


def test_cancel_shuts_down_in_flight_connections(monkeypatch):
    client = hosted_model("big", URL).connect()
    connect = Mock()
    connect.return_value.getresponse.side_effect = lambda: client.cancel() or Mock(
        status=200, read=lambda: b"{}"
    )
    monkeypatch.setattr(http.client, "HTTPSConnection", connect)
    client(GREETING_REQUEST)
    connect.return_value.sock.shutdown.assert_called_once()


@pytest.mark.parametrize(
    ("status", "timeout", "attempts"), [(401, 90, 1), (429, 90, 4), (429, 0.001, 1)]
)
def test_retries_are_bounded_and_errors_redact_api_key(status, timeout, attempts):
    transport = ScriptedTransport(*[(status, f"refused {API_KEY}")] * 9)
    with pytest.raises(ModelServiceError, match=f"status {status}") as exc_info:
        transport.client()(GREETING_REQUEST._replace(timeout=timeout))
    assert len(transport.received) == attempts
    assert API_KEY not in str(exc_info.value) and exc_info.value.http_status == status


def test_api_key_is_read_only_on_connect(monkeypatch):
    model = hosted_model("big", URL)
    assert API_KEY.encode() not in pickle.dumps(model)
    monkeypatch.delenv(API_KEY_ENV_VAR)
    with pytest.raises(ModelServiceError, match=API_KEY_ENV_VAR):
        model.connect()


def test_rejects_non_https_url():
    with pytest.raises(ValueError, match="https"):
        hosted_model("big", "http://model.example")


def test_connection_is_reused_until_it_fails(monkeypatch):
    connect = Mock()
    connect.return_value.request.side_effect = [None, ConnectionResetError(), None]
    monkeypatch.setattr(http.client, "HTTPSConnection", connect)
    transport = HttpsTransport(URL)
    transport.post(b"{}", {}, 5)
    with pytest.raises(ConnectionResetError):
        transport.post(b"{}", {}, 5)
    assert connect.call_count == 1
    transport.post(b"{}", {}, 5)
    assert connect.call_count == 2
    connect.return_value.request.assert_called_with(
        "POST", "/v1/chat/completions?version=1", b"{}", {}
    )

"""An HTTPS client for hosted models that implement the chat-completions API.

The API key is read from the executor's environment when a task starts. It is never included in a query
plan, closure or result, and it is redacted from error messages.
"""

from __future__ import annotations

import http.client
import json
import os
import queue
import random
import socket
import ssl
import time
from collections.abc import Callable, Mapping
from contextlib import suppress
from email.utils import mktime_tz, parsedate_tz
from functools import partial
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit

from leadflow.models.base import (
    Choice,
    Completion,
    Model,
    ModelError,
    Request,
    ToolCall,
)

API_KEY_ENV_VAR = "LEADFLOW_MODEL_KEY"

_RETRYABLE_STATUS_CODES = frozenset({408, 429, 500, 502, 503, 504})
_MAX_ATTEMPTS = 4
_FIRST_PAUSE_SECONDS = 0.5
# At several seconds per call, these limit each task and batch, and so the work redone after a failure, to minutes.
_DEFAULT_CALL_LIMITS = {"calls_per_task": 1000, "calls_per_batch": 200_000}


class ModelServiceError(ModelError):
    """Raised when the service rejects a request or is unreachable."""


class Response(NamedTuple):
    """An HTTP status (None if no response was received), body and optional ``Retry-After`` header."""

    status: int | None
    body: bytes
    retry_after: str | None = None

    def seconds_to_wait(self) -> float:
        """Return the ``Retry-After`` delay in seconds. The header may be a number of seconds or an HTTP date."""
        header_value = (self.retry_after or "").strip()
        retry_at = parsedate_tz(header_value)
        return (
            int(header_value)
            if header_value.isdecimal()
            else mktime_tz(retry_at) - time.time() if retry_at else 0
        )


class Transport(Protocol):
    def post(
        self, body: bytes, headers: Mapping[str, str], timeout: float
    ) -> Response | tuple[int, bytes]:
        """Send one request and return the response."""

    def close(self) -> None:
        """Close all connections and abort in-flight requests. Subsequent requests open new connections."""


class HttpsTransport:
    """Posts to one URL using a pool of keep-alive connections shared by a task's threads."""

    def __init__(self, url: str):
        self._url = urlsplit(url)
        self._idle: queue.SimpleQueue[http.client.HTTPSConnection] = queue.SimpleQueue()
        self._busy: set[http.client.HTTPSConnection] = set()

    def post(self, body: bytes, headers: Mapping[str, str], timeout: float) -> Response:
        try:
            connection = self._idle.get_nowait()
        except queue.Empty:
            connection = http.client.HTTPSConnection(self._url.netloc)
        connection.timeout = timeout
        if connection.sock:
            connection.sock.settimeout(timeout)
        self._busy.add(connection)
        try:
            connection.request(
                "POST", self._url._replace(scheme="", netloc="").geturl(), body, headers
            )
            response = connection.getresponse()
            result = Response(
                response.status, response.read(), response.getheader("Retry-After")
            )
        except BaseException:
            connection.close()
            raise
        finally:
            self._busy.discard(connection)
        self._idle.put(connection)
        return result

    def close(self) -> None:
        # Unlike close(), shutdown() wakes a thread that is blocked on the socket.
        for sock in filter(None, [connection.sock for connection in self._busy.copy()]):
            with suppress(OSError):
                sock.shutdown(socket.SHUT_RDWR)
        with suppress(queue.Empty):
            while True:
                self._idle.get_nowait().close()


class ChatClient:
    """A chat-completions client that retries transient HTTP and network errors within each request's timeout."""

    def __init__(
        self, url: str, key_variable: str, transport: Callable[[str], Transport]
    ):
        self._key = os.environ.get(key_variable, "").strip()
        if not self._key or not self._key.isprintable():
            raise ModelServiceError(
                f"the environment variable {key_variable} holds no usable key on this executor"
            )
        self._transport = transport(url)

    def __call__(self, request: Request) -> Completion:
        response = json.loads(
            self._post(json.dumps(_request_body(request)).encode(), request.timeout)
        )
        choices = [_choice(choice) for choice in response.get("choices") or []]
        usage = response.get("usage") or {}
        return Completion(
            choices, usage.get("prompt_tokens"), usage.get("completion_tokens")
        )

    def close(self) -> None:
        self._transport.close()

    cancel = close

    def _post(self, body: bytes, timeout: float) -> bytes:
        headers = {
            "Authorization": f"Bearer {self._key}",
            "Content-Type": "application/json",
        }
        deadline = time.monotonic() + timeout
        for attempt in range(1, _MAX_ATTEMPTS + 1):
            try:
                response = Response(
                    *self._transport.post(body, headers, deadline - time.monotonic())
                )
            except (TimeoutError, ssl.SSLCertVerificationError):
                raise
            except (OSError, http.client.HTTPException) as error:
                response = Response(None, repr(error).encode())
            status = response.status
            if status == 200:
                return response.body
            # Exponential backoff with jitter, so tasks that hit a rate limit together do not all retry at once.
            delay = _FIRST_PAUSE_SECONDS * 2 ** (attempt - 1) * random.uniform(0.5, 1)
            delay += max(response.seconds_to_wait(), 0)
            is_non_retryable = (
                status is not None and status not in _RETRYABLE_STATUS_CODES
            )
            if (
                is_non_retryable
                or attempt == _MAX_ATTEMPTS
                or time.monotonic() + delay >= deadline
            ):
                break
            time.sleep(delay)
        error_message = response.body.decode(errors="replace").replace(
            self._key, "<key>"
        )
        raise ModelServiceError(
            (
                f"status {status}: {error_message}"
                if status
                else f"no response: {error_message}"
            ),
            status,
        )


def _request_body(request: Request) -> dict:
    body = {
        "model": request.model_id,
        "max_completion_tokens": request.max_output_tokens,
        "messages": [_message(turn) for turn in request.turns],
    }
    if request.tools:
        body["tools"] = [
            {"type": "function", "function": tool} for tool in request.tools
        ]
    return body


def _message(turn: dict) -> dict:
    if "tool_calls" not in turn:
        return {**turn, "content": turn["content"] or ""}
    tool_calls = [
        {
            "id": call["id"],
            "type": "function",
            "function": {"name": call["name"], "arguments": call["arguments"]},
        }
        for call in turn["tool_calls"]
    ]
    return {**turn, "tool_calls": tool_calls}


def _choice(choice: dict) -> Choice:
    message = choice.get("message") or {}
    tool_calls = [
        ToolCall(
            call.get("id"),
            call["function"].get("name"),
            call["function"].get("arguments"),
        )
        for call in message.get("tool_calls") or []
    ]
    return Choice(message.get("content"), choice.get("finish_reason"), tool_calls)


def hosted_model(
    model_id: str,
    url: str,
    key_variable: str = API_KEY_ENV_VAR,
    transport: Callable[[str], Transport] = HttpsTransport,
    **settings,
) -> Model:
    """Create a model for the chat-completions endpoint at ``url``; ``settings`` are passed to :class:`Model`."""
    if urlsplit(url).scheme != "https":
        raise ValueError(
            "the model's URL must use https, since every call carries the key"
        )
    return Model(
        model_id,
        model_id,
        partial(ChatClient, url, key_variable, transport),
        **_DEFAULT_CALL_LIMITS | settings,
    )

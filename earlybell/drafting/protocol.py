"""The drafting service interface: any picklable ``Request -> Reply`` callable.

A service may define two optional attributes, which ``RetryingService`` adds to any callable: ``key_variable``
names its required environment variable, and ``backoff`` sets the retry policy for transient errors.
Apart from the service itself, this is the only drafting code that runs in Python workers.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# Required fields for each student in a reply, and the length limits requested for the generated text.
ITEM_FIELDS = ("student_id", "facilitator_summary", "whatsapp_message")
SUMMARY_SENTENCES = 2
MESSAGE_WORD_LIMIT = 100

TRANSIENT_ERRORS = ("timeout", "rate_limit", "connection", "server_error")


class Request(NamedTuple):
    """A drafting request for one batch. ``attempt`` is 1 or 2; ``number`` counts calls across both attempts.

    ``payload`` is a JSON array of students. ``request_id`` is the same whenever the same batch is
    sent, so a service can use it as an idempotency key.
    """

    request_id: str
    batch_no: int
    attempt: int
    payload: str
    number: int = 1


class Reply(NamedTuple):
    """A service response. ``content`` is a JSON array of text and tool_use blocks."""

    content: str | None
    stop_reason: str | None = "tool_use"
    input_tokens: int = 0
    output_tokens: int = 0


class ServiceError(Exception):
    """A failed service call. ``kind`` is one of ``TRANSIENT_ERRORS``, or invalid_request."""

    def __init__(self, kind: str) -> None:
        super().__init__(kind)
        self.kind = kind


class AuthenticationError(Exception):
    """The API key is missing or invalid. No batch could succeed, so the job fails instead of recording a result."""


Service = Callable[[Request], Reply]


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff within an attempt, with per-request jitter to avoid synchronised retries."""

    retries: int = 3
    first_pause: float = 0.5
    wait: Callable[[float], object] = time.sleep

    def pause(self, request_id: str, retry: int) -> float:
        """Wait before the given zero-based retry and return the delay in seconds."""
        seconds = (
            self.first_pause * 2**retry * random.Random(request_id).uniform(0.5, 1)
        )
        self.wait(seconds)
        return seconds


@dataclass(frozen=True)
class RetryingService:
    """A service wrapper that adds a retry policy and an API key variable to check before a run starts."""

    service: Service
    key_variable: str | None = None
    backoff: Backoff = Backoff()

    def __call__(self, request: Request) -> Reply:
        return self.service(request)


class Exchange(NamedTuple):
    """The call results for one batch: the first attempt's error, the final attempt's result and the backoff delays."""

    first_error: str | None
    attempt: int
    error_kind: str | None
    content: str | None
    stop_reason: str | None
    input_tokens: int
    output_tokens: int
    pauses: list[float]


def ask(service: Service, request_id: str, batch_no: int, payload: str) -> Exchange:
    """Call the service with up to two attempts. Errors other than ``AuthenticationError`` are returned, not raised."""
    backoff = getattr(service, "backoff", Backoff(retries=0))
    delays = []

    def run_attempt(attempt: int) -> tuple[str | None, Reply]:
        for retry in range(backoff.retries + 1):
            error, reply = _call(
                service,
                Request(request_id, batch_no, attempt, payload, attempt + len(delays)),
            )
            if error not in TRANSIENT_ERRORS or retry == backoff.retries:
                break
            delays.append(backoff.pause(request_id, retry))
        return error, reply

    first_error, reply = run_attempt(1)
    if first_error is None:
        return Exchange(None, 1, None, *reply, delays)
    error, reply = run_attempt(2)
    return Exchange(first_error, 2, error, *reply, delays)


def _call(service: Service, request: Request) -> tuple[str | None, Reply]:
    try:
        return None, Reply(*service(request))
    except AuthenticationError:
        raise
    except TimeoutError:
        kind = "timeout"
    except OSError:
        kind = "connection"
    except Exception as error:
        kind = str(getattr(error, "kind", "server_error"))
    return kind, Reply(None, None)

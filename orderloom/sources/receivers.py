"""Handing JSON bodies to a receiver, with retries. This is the code that runs in Python workers.

A receiver is any picklable function from a :class:`Request` to an HTTP status and the reply's
text. It raises ``TimeoutError`` or ``ConnectionError`` where those apply, and another ``OSError``
for any other failure of the request.
"""

from __future__ import annotations

import http.client
import json
import re
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa

from orderloom.rules import MAX_RETRIES, REQUEST_TIMEOUT_SECONDS

_ERROR_KINDS = (
    (TimeoutError, "timeout"),
    (ConnectionError, "connection"),
    (OSError, "request"),
)
_MILLISECOND = timedelta(milliseconds=1)


@dataclass(frozen=True)
class Request:
    """One attempt to send a body. ``key`` is its order id or batch number."""

    key: str
    body: str
    attempt: int
    timeout_seconds: float
    headers: Mapping[str, str] = field(repr=False)


Receiver = Callable[[Request], tuple[int, str]]


class Attempt(NamedTuple):
    """One request, with its reply or else its error."""

    sent_at: datetime
    duration_ms: int
    http_status: int | None
    error_kind: str | None
    response_text: str | None


class Outcome(NamedTuple):
    """How a send ended: its last attempt, and what it took to get there."""

    attempts: int
    waited_seconds: int
    http_status: int | None
    error_kind: str | None
    response_text: str | None
    attempt_log: list[Attempt]


_RESPONSE_ARROW_TYPES = (pa.int32(), pa.string(), pa.string())
_ATTEMPT_ARROW_TYPE = pa.struct(
    zip(
        Attempt._fields, (pa.timestamp("us", "UTC"), pa.int64(), *_RESPONSE_ARROW_TYPES)
    )
)
_SEND_RESULT_ARROW_TYPES = (
    pa.int32(),
    pa.int32(),
    *_RESPONSE_ARROW_TYPES,
    pa.list_(_ATTEMPT_ARROW_TYPE),
)


def system_clock() -> datetime:
    """Return the current time."""
    return datetime.now(timezone.utc)


def accept_all(request: Request) -> tuple[int, str]:
    """A receiver for dry runs, or where another system collects the outbox."""
    return 200, ""


@dataclass(frozen=True)
class HttpReceiver:
    """POSTs each body to ``url``, over connections that are kept open for the next one.

    Redirects aren't followed, so the token goes nowhere else.
    """

    url: str
    _idle: list = field(default_factory=list, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError("A receiver's URL starts with http:// or https://")

    def __reduce__(self) -> tuple:
        return type(self), (self.url,)

    def __call__(self, request: Request) -> tuple[int, str]:
        # There may be no idle connection, or the other side may have closed it meanwhile.
        with suppress(IndexError, ConnectionError):
            return self._post(self._idle.pop(), request)
        url = urlsplit(self.url)
        secure = url.scheme == "https"
        connect = http.client.HTTPSConnection if secure else http.client.HTTPConnection
        return self._post(connect(url.netloc, timeout=request.timeout_seconds), request)

    def _post(
        self, connection: http.client.HTTPConnection, request: Request
    ) -> tuple[int, str]:
        url = urlsplit(self.url)
        target = (url.path or "/") + (f"?{url.query}" if url.query else "")
        try:
            connection.request(
                "POST", target, request.body.encode(), dict(request.headers)
            )
            response = connection.getresponse()
            reply = response.status, response.read().decode(errors="replace")
        except OSError:
            connection.close()
            raise
        except http.client.HTTPException as error:
            connection.close()
            raise OSError(str(error)) from error
        self._idle.append(connection)
        return reply


@dataclass(frozen=True)
class Sender:
    """A receiver and the way to call it.

    Server errors and timeouts are retried after 1, 2, 4, ... seconds; nothing else is. The bearer
    ``token`` is kept out of ``repr`` and masked in any text that comes back. However few or many
    the bodies, they are dealt out to ``tasks`` that each keep up to ``threads`` requests open.
    """

    receiver: Receiver = accept_all
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = REQUEST_TIMEOUT_SECONDS
    max_retries: int = MAX_RETRIES
    tasks: int = 8
    threads: int = 1
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], datetime] = system_clock
    name: str | None = None

    def __post_init__(self) -> None:
        if self.token and not re.fullmatch(r"[!-~]+", self.token):
            raise ValueError(
                "A bearer token is printable ASCII, without spaces or line breaks"
            )

    @property
    def destination(self) -> str:
        """What a run remembers having sent to: the ``name``, else the receiver's URL or name."""
        code = (
            self.receiver
            if hasattr(self.receiver, "__qualname__")
            else type(self.receiver)
        )
        return self.name or getattr(
            self.receiver, "url", f"{code.__module__}.{code.__qualname__}"
        )

    def send(self, key: str, body: str) -> Outcome:
        """Send one body until it needs no retry or none is left. Never raises."""
        log, waited, start = [], 0, self.clock()
        while True:
            status, error_kind, text = self._attempt(key, body, len(log) + 1)
            end = max(start, self.clock())
            ending = (status, error_kind, self._masked(text))
            log.append(Attempt(start, (end - start) // _MILLISECOND, *ending))
            is_transient = error_kind == "timeout" or (
                status is not None and status >= 500
            )
            if not is_transient or len(log) > self.max_retries:
                return Outcome(len(log), waited, *ending, log)
            pause = 2 ** (len(log) - 1)
            self.sleep(pause)
            waited = waited + pause
            start = max(end + timedelta(seconds=pause), self.clock())

    def send_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send each row's ``key`` and ``body``, and put its :class:`Outcome` in their place."""
        with ThreadPoolExecutor(self.threads) as pool:
            each = pool.map if self.threads > 1 else map
            for batch in batches:
                keys, bodies = batch["key"].to_pylist(), batch["body"].to_pylist()
                outcomes = list(each(self.send, keys, bodies))
                batch = batch.drop_columns(["key", "body"])
                for name, kind in zip(Outcome._fields, _SEND_RESULT_ARROW_TYPES):
                    values = pa.array(
                        [getattr(outcome, name) for outcome in outcomes], kind
                    )
                    batch = batch.append_column(name, values)
                yield batch

    def _attempt(
        self, key: str, body: str, attempt: int
    ) -> tuple[int | None, str | None, str | None]:
        headers = {"Content-Type": "application/json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        try:
            status, text = self.receiver(
                Request(key, body, attempt, self.timeout_seconds, headers)
            )
            return int(status), None, None if text is None else str(text)
        except Exception as error:
            kinds = (kind for cause, kind in _ERROR_KINDS if isinstance(error, cause))
            return None, next(kinds, "other"), str(error)

    def _masked(self, text: str | None) -> str | None:
        if not (text and self.token):
            return text
        escaped = json.dumps(self.token)[1:-1]
        forms = (
            escaped.replace("/", r"\/"),
            escaped,
            repr(self.token)[1:-1],
            self.token,
        )
        return re.sub(
            "|".join(map(re.escape, (*forms, quote(self.token, "")))), "***", text
        )

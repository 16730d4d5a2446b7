"""Fake receivers for delivery dry runs, which simulate every failure mode of a real receiver.

They need no network access. The last character of a request's key determines its outcome.
"""

from __future__ import annotations

import json
import secrets
from datetime import datetime

from orderloom.sources.receivers import Receiver, Request, Sender, system_clock


def build_dry_run_sender(
    receiver: Receiver, frozen_time: datetime | None = None
) -> Sender:
    """Return a sender with a dummy token that accumulates backoff delays instead of sleeping.

    With ``frozen_time``, every send starts at that time and only backoff delays add elapsed time.
    """
    clock = system_clock if frozen_time is None else lambda: frozen_time
    return Sender(
        receiver, token=secrets.token_hex(), sleep=lambda seconds: None, clock=clock
    )


def unreliable_order_receiver(request: Request) -> tuple[int, str]:
    """Simulate the response to an order request, based on the last character of its key.

    0 returns 503, 1 returns 429, 2 times out on the first two attempts, 3 returns 201, 4 always
    times out and 5 raises a connection error. Every other request returns 200.
    """
    key_suffix = request.key[-1:]
    if key_suffix == "4" or (key_suffix == "2" and request.attempt <= 2):
        raise TimeoutError
    if key_suffix == "5":
        raise ConnectionError("refused")
    return {"0": (503, "busy"), "1": (429, "slow down"), "3": (201, "")}.get(
        key_suffix, (200, "")
    )


def unreliable_batch_receiver(request: Request) -> tuple[int, str]:
    """Simulate the response to a batch request, based on the last character of its key.

    1 times out on the first attempt, 2 returns 503, 3 returns 201 (queued), 4 raises a connection
    error and 5 always times out. Every other request returns 200 with the event count.
    """
    key_suffix = request.key[-1:]
    if key_suffix == "5" or (key_suffix == "1" and request.attempt == 1):
        raise TimeoutError
    if key_suffix == "4":
        raise ConnectionError("refused")
    ok_response = 200, json.dumps({"created": len(json.loads(request.body)["events"])})
    return {"2": (503, "busy"), "3": (201, "queued")}.get(key_suffix, ok_response)

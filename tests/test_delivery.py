"""Tests for delivery retries and response aggregation. No test opens a real connection."""

from __future__ import annotations

import http.client
import json
import os
import uuid
from unittest import mock
from urllib.parse import quote

import pytest
from pyspark import TaskContext

from orderloom.operators.delivery import (
    add_batch_send_counts,
    deliver_batches,
    summarize_sends,
)
from orderloom.sources.receivers import HttpReceiver, Sender
from orderloom.sources.schemas import EVENT_BATCH
from orderloom.sources.tables import Table
from tests.comparing import collect_as_dict, collect_column, records

# Dummy token used only in tests.
TOKEN = "not-a-real-token"


@pytest.mark.parametrize(
    ("answers", "waits", "ending"),
    [
        ([(200, "ok")], [], (200, None, "ok")),
        ([(429, "slow down")], [], (429, None, "slow down")),
        ([(503, "busy")] * 4, [1, 2, 4], (503, None, "busy")),
        ([TimeoutError(), (500, ""), (201, "")], [1, 2], (201, None, "")),
        ([TimeoutError("late")] * 4, [1, 2, 4], (None, "timeout", "late")),
        ([ConnectionError("refused")], [], (None, "connection", "refused")),
        ([OSError("bad certificate")], [], (None, "request", "bad certificate")),
        ([(502, ""), ValueError("bug")], [1], (None, "other", "bug")),
    ],
)
def test_retries_only_server_errors_and_timeouts(answers, waits, ending):
    sleep_calls = []
    outcome = Sender(mock.Mock(side_effect=answers), sleep=sleep_calls.append).send(
        "1", "{}"
    )
    assert outcome[:5] == (len(answers), sum(waits), *ending)
    assert (
        len(outcome.attempt_log) == len(answers)
        and outcome.attempt_log[-1][2:] == ending
    )
    assert sleep_calls == waits


def test_timeout_and_max_retries_are_configurable():
    receiver = mock.Mock(side_effect=TimeoutError)
    Sender(receiver, timeout_seconds=2, max_retries=1, sleep=lambda _: None).send(
        "1", "{}"
    )
    requests = [call.args[0] for call in receiver.call_args_list]
    assert [(request.attempt, request.timeout_seconds) for request in requests] == [
        (1, 2),
        (2, 2),
    ]


def test_token_is_sent_but_redacted_from_output():
    receiver = mock.Mock(
        side_effect=lambda request: (401, request.headers["Authorization"])
    )
    sender = Sender(receiver, TOKEN)
    assert sender.send("1", "{}").response_text == "Bearer ***"
    assert TOKEN not in repr(sender) + repr(receiver.call_args)


def test_http_receiver_posts_json():
    with mock.patch.object(http.client, "HTTPSConnection") as connection_cls:
        connection = connection_cls.return_value
        connection.getresponse.return_value = mock.Mock(
            status=201, read=lambda: "sí".encode()
        )
        sender = Sender(HttpReceiver("https://receiver.invalid:8443/orders?v=2"), TOKEN)
        assert sender.send("1", '"ñ"')[2:5] == (201, None, "sí")
        connection.getresponse.side_effect = http.client.BadStatusLine("noise")
        assert sender.send("1", '"ñ"').error_kind == "request"
    connection_cls.assert_called_once_with("receiver.invalid:8443", timeout=30)
    headers = {"Content-Type": "application/json", "Authorization": f"Bearer {TOKEN}"}
    connection.request.assert_called_with(
        "POST", "/orders?v=2", '"ñ"'.encode(), headers
    )
    connection.close.assert_called_once()


def test_reconnects_when_keep_alive_connection_is_stale():
    response = mock.Mock(status=200, read=bytes)
    with mock.patch.object(http.client, "HTTPConnection") as connection_cls:
        connection_cls.return_value.getresponse.side_effect = [
            response,
            ConnectionResetError(),
            response,
        ]
        sender = Sender(HttpReceiver("http://receiver.invalid"))
        assert [sender.send("1", "{}")[:3] for _ in range(2)] == [(1, 0, 200)] * 2
    assert connection_cls.call_count == 2


def test_rejects_invalid_token_without_leaking_it():
    with pytest.raises(ValueError, match="bearer token") as exc_info:
        Sender(token=f"{TOKEN}\n")
    assert TOKEN not in str(exc_info.value)


@pytest.mark.parametrize("escape", [json.dumps, repr, lambda token: quote(token, "")])
def test_redacts_escaped_token_in_response(escape):
    token = f'{TOKEN}/\\"+='
    outcome = Sender(lambda request: (401, escape(token)), token).send("1", "{}")
    assert TOKEN not in repr(outcome) and "***" in outcome.response_text


def test_small_input_is_sent_from_multiple_partitions(spark):
    batches_df = spark.createDataFrame(
        [(batch_no, 1, "{}") for batch_no in range(20)], EVENT_BATCH
    )
    sender = Sender(lambda request: (200, str(TaskContext.get().partitionId())))
    assert (
        len(
            set(
                collect_column(
                    deliver_batches(batches_df.coalesce(1), sender), "response_text"
                )
            )
        )
        > 4
    )


def test_aggregates_responses_into_event_counts(spark):
    response_body = {
        "created": 5,
        "updated": 2,
        "skipped": 2,
        "errors": 1,
        "details": {"error_messages": ["x"]},
    }
    responses = {
        "1": (200, json.dumps(response_body)),
        "2": (201, "queued"),
        "3": (200, "{}"),
        "4": (200, "ok"),
    }
    batches_df = spark.createDataFrame(
        [(int(batch_no), 10, "{}") for batch_no in responses], EVENT_BATCH
    )
    outcomes_df = deliver_batches(
        batches_df, Sender(lambda request: responses[request.key])
    ).checkpoint()
    assert collect_as_dict(outcomes_df, "batch_no", "created") == {
        1: 5,
        2: None,
        3: None,
        4: None,
    }
    assert records(
        summarize_sends(add_batch_send_counts(outcomes_df), [], ["batch_no"])
    ) == [
        {
            "batches": 4,
            "total_events": 40,
            "successful": 27,
            "skipped": 2,
            "failed": 11,
            "errors": ["x", "Batch 2: Failed: 201 - queued"],
        }
    ]


def test_reading_outcome_table_does_not_resend(spark, tmp_path):
    requests_dir = tmp_path / "inbox"
    requests_dir.mkdir()

    def receiver(request):
        (requests_dir / f"{request.key}-{uuid.uuid4()}").touch()
        raise ConnectionError(f"rejected {request.headers['Authorization']}")

    batches_df = spark.createDataFrame(
        [(batch_no, 1, str(batch_no)) for batch_no in range(1, 31)], EVENT_BATCH
    )
    sender = Sender(receiver, TOKEN, tasks=2, threads=3)
    outcomes_df = Table(spark, tmp_path / "outcomes").append(
        deliver_batches(batches_df, sender)
    )
    [summary] = records(
        summarize_sends(add_batch_send_counts(outcomes_df), [], ["batch_no"])
    )
    first_ten_errors = [
        f"Batch {batch_no}: Connection error: rejected Bearer ***"
        for batch_no in range(1, 11)
    ]
    assert (summary["failed"], summary["errors"]) == (30, first_ten_errors)
    assert TOKEN not in str(records(outcomes_df))
    assert len(list(requests_dir.iterdir())) == 30


def test_worker_crash_resends_without_duplicating_outcomes(spark, tmp_path):
    crash_marker = tmp_path / "died"

    def receiver(request):
        if request.key == "3" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return 200, ""

    batches_df = spark.createDataFrame(
        [(batch_no, 1, "{}") for batch_no in range(1, 6)], EVENT_BATCH
    )
    outcomes_df = Table(spark, tmp_path / "outcomes").append(
        deliver_batches(batches_df, Sender(receiver))
    )
    assert crash_marker.exists()
    assert collect_column(outcomes_df.filter("ok"), "batch_no") == [1, 2, 3, 4, 5]

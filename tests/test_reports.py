"""Edge-case tests for the reports, using hand-written inputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from orderloom.operators import delivery_log, groups, shipments
from orderloom.plans.shipments import order_promise_outcomes
from orderloom.plans.store import history_repair_events
from tests.comparing import collect_as_dict, collect_column, records
from tests.rows import ago, make_input_df, registered, snapshot, stored, write_tables


@pytest.fixture
def history(spark):
    """Return a factory that builds a tracking history from (order, status, timestamp) tuples."""

    def make_history(*events, **columns):
        rows = [
            stored(event_id, *event, **columns) for event_id, event in enumerate(events)
        ]
        return make_input_df(spark, "shipment_tracking", rows)

    return make_history


def test_transition_statistics_collapse_consecutive_duplicate_statuses(history):
    steps = [
        ("pending", 10),
        ("pending", 9),
        ("dispatched", 6),
        ("pending", 6),
        ("dispatched", 5),
    ]
    stats_df = shipments.compute_transition_statistics(
        history(*(("r1", s, ago(hours=h)) for s, h in steps))
    )
    assert [tuple(row.values())[1:] for row in records(stats_df)] == [
        ("dispatched", "pending", 1, 1, 0.0, 0.0),
        ("pending", "dispatched", 2, 1, 2.5, 2.5),
    ]


def test_scorecard_percentiles_count_only_deliveries_after_dispatch(history):
    events = [(f"r{n}", "dispatched", ago(hours=20)) for n in range(12)]
    events += [(f"r{n}", "delivered", ago(hours=20 - n)) for n in range(1, 11)]
    events += [
        ("r0", "delivered", ago(hours=21)),
        ("r0", "delivery_failed", ago(hours=20)),
    ]
    history_df = history(
        *events, courier_name=" RAYO", event_location="Alto, Bajo, Sur "
    )
    [row] = records(shipments.build_courier_scorecard(history_df))
    assert tuple(row.values()) == ("rayo", "Sur", 12, 10, 1, 5.0, 9.0)


def test_daily_backlog_handles_dst_transition(history):
    # DST ends in Santiago, so April 5 starts an hour later in UTC than the preceding days.
    midnight = datetime(2026, 4, 5, 4, tzinfo=timezone.utc)
    history_df = history(
        ("r1", "pending", midnight - timedelta(minutes=30)),
        ("r2", "pending", midnight),
        ("r3", "pending", midnight - timedelta(days=400)),
        ("r3", "delivered", midnight - timedelta(hours=24, minutes=30)),
    )
    backlog_df = shipments.compute_daily_backlog(
        history_df, date(2026, 4, 4), date(2026, 4, 6)
    )
    counts = {
        day.day: count
        for day, count in collect_as_dict(backlog_df, "day", "open_orders").items()
    }
    assert counts == {4: 1, 5: 1, 6: 2}


def test_promise_outcomes(spark, tmp_path):
    age_hours = {
        "on_time": 60,
        "late": 60,
        "closed": 60,
        "overdue": 49,
        "open": 48,
        "no_promise": None,
    }
    data_dir = write_tables(
        tmp_path,
        orders_enriched=[
            snapshot(n, order_created_at=h and ago(hours=h))
            for n, h in age_hours.items()
        ],
        order_registry=[registered(order_id) for order_id in age_hours],
        shipment_tracking=[
            stored(1, "ron_time", "delivered", ago(hours=12)),
            stored(2, "ron_time", "returned", ago(hours=1)),
            stored(3, "rlate", "delivered", ago(-1, hours=12)),
            stored(4, "rclosed", "cancelled", ago(hours=50)),
        ],
    )
    outcomes = collect_as_dict(
        order_promise_outcomes(spark, data_dir), "marketplace_order_id", "outcome"
    )
    assert outcomes == {order_id: order_id for order_id in age_hours}


def test_repair_events_cover_only_stale_or_empty_histories(spark, tmp_path):
    order_ids = ["empty", "behind", "ahead", "same"]
    data_dir = write_tables(
        tmp_path,
        orders_enriched=[
            snapshot(order_id) for order_id in [*order_ids, "unregistered"]
        ],
        order_registry=[registered(order_id) for order_id in order_ids],
        shipment_tracking=[
            stored(1, "rbehind", "pending", ago(60)),
            stored(2, "rahead", "delivered", ago(1)),
            stored(3, "rsame", "dispatched", ago(60)),
        ],
    )
    repairs_df = history_repair_events(spark, data_dir)
    assert collect_column(repairs_df, "marketplace_order_id") == ["behind", "empty"]


def test_redelivery_queue_counts_failures_since_last_success(spark):
    statuses_by_order = {
        "stale": [500, 200, 429, 503],
        "recovered": [503, 201],
        "missing": [400],
    }
    sends = [
        (order_id, status)
        for order_id, statuses in statuses_by_order.items()
        for status in statuses
    ]
    common_fields = {"attempt_no": 1, "run_id": 1, "feed": "orders", "sent_at": ago()}
    attempts = [
        {
            **common_fields,
            "send_id": send_id,
            "order_id": order_id,
            "http_status": status,
        }
        for send_id, (order_id, status) in enumerate(sends)
    ]
    outcomes_df = delivery_log.get_send_outcomes(
        make_input_df(spark, "delivery_attempts", attempts * 2)
    )
    queue_df = delivery_log.redelivery_queue(outcomes_df)
    actual = queue_df.select(
        "order_id", "failed_sends", "ever_delivered", "retryable"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("missing", 1, False, False),
        ("stale", 2, True, True),
    ]


@pytest.mark.parametrize(
    ("lookback", "expected"), [(20, (2, 1, 2)), (2**31 - 1, (3, 1, 1))]
)
def test_missed_version_counts_depend_on_lookback_window(spark, lookback, expected):
    order_ages = [
        ("edge", 20),
        ("old", 21),
        ("replaced", 10),
        ("replaced", 0),
        ("future", -1),
    ]
    snapshots = [
        snapshot(order_id, processed_at=ago(minutes))
        for order_id, minutes in order_ages
    ]
    run = {"feed": "tracking", "started_at": ago(), "lookback_minutes": lookback}
    runs_df = make_input_df(
        spark, "feed_runs", [{**run, "run_id": 1}, {**run, "run_id": 2}]
    )
    snapshots_df = make_input_df(spark, "orders_enriched", snapshots * 2)
    [counts] = records(
        delivery_log.count_versions_missed_by_runs(snapshots_df, runs_df)
    )
    assert (counts["seen"], counts["superseded"], counts["uncovered"]) == expected


def test_shipment_groups_link_orders_by_identifier_of_same_type_and_marketplace(spark):
    snapshots = [
        snapshot(
            "a", shipping_info={"tracking_number": "N/A"}, custom_fields={"pack_id": 1}
        ),
        snapshot(
            "b", shipping_info={"shipping_id": 2}, custom_fields={"pack_id": " 1"}
        ),
        snapshot("c", shipping_info={"shipping_id": "2"}),
        snapshot(
            "other kind", shipping_info={"shipping_id": 1, "tracking_number": "N/A"}
        ),
        snapshot("other marketplace", "FALA", shipping_info={"shipping_id": 2}),
    ]
    groups_df = groups.build_shipment_groups(
        make_input_df(spark, "orders_enriched", snapshots)
    )
    assert collect_column(groups_df, "group_id") == [
        "a",
        "a",
        "a",
        "other kind",
        "other marketplace",
    ]

"""Table-driven unit tests for the column functions."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, transform, unix_seconds

from orderloom import rules
from orderloom.functions import json_values, text, times
from orderloom.functions.statuses import BUILT_IN_STATUSES, roll_up_status


@pytest.fixture
def check(spark):
    """Return a helper that checks a function of column ``x`` against (input, expected) pairs."""

    def assert_results(column_fn, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"x {data_type}"
        ).coalesce(1)
        results = df.select(column_fn(col("x")).alias("y")).toArrow()["y"].to_pylist()
        assert [(value, result) for (value, _), result in zip(cases, results)] == cases

    return assert_results


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_parses_json_scalars_as_strings(check):
    check(
        lambda _: json_values.parse_json_column("x", json_values.json_object("a")).a,
        {
            '{"a": "ñ"}': "ñ",
            '{"a": 12345678901234567890123}': "12345678901234567890123",
            '{"a": true}': "true",
            '{"a": ""}': "",
            '{"a": "{\\"looks\\": \\"nested\\"}"}': '{"looks": "nested"}',
            '{"a": "[sale] lamp"}': "[sale] lamp",
            ' {"a": 1, "a": 1}\n': "1",
            '{"a": "[x]", "b": 1, "b": 2}': "[x]",
            '{"a": {"b": 1}}': None,
            '{"a": []}': None,
            '{"a": null}': None,
            '{"A": 1}': None,
            '[{"a": 1}]': None,
            None: None,
        },
    )


def test_malformed_json_parses_to_null(check):
    # Synthetic, deliberately corrupted JSON.
    corrupted = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        '{"a": 1, "b": NaN}',
    ]
    corrupted += [
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 1, "b": "\t"}',
        '{"a": 1, "b": 01}',
        "",
    ]
    null_cases = dict.fromkeys(corrupted)
    check(
        lambda _: json_values.parse_json_column("x", json_values.json_object("a")).a,
        null_cases,
    )
    check(lambda _: json_values.object_keys("x"), null_cases)


def test_fuzzed_json_parsing_matches_stdlib(check):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_with_stdlib(document: str) -> list | None:
        try:
            items = json.loads(document, parse_constant=reject_constant, parse_int=str)
        except ValueError:
            return None
        values = (item.get("a") if isinstance(item, dict) else None for item in items)
        return [value if isinstance(value, str) else None for value in values]

    # Generate deliberately corrupted copies of one synthetic document.
    seed_json = json.dumps(
        [{"a": "x{y", "b": {"a": [1, "\n"]}}, {"c": None, "a": "[ñ]"}, {"a": 12}]
    )
    plain_seed_json = seed_json.replace('"[', '"')
    rng, fuzzed_documents = random.Random(1), set()
    while len(fuzzed_documents) < 3_000:
        characters = list(rng.choice([seed_json, plain_seed_json]))
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(characters))
            characters[index : index + rng.choice([0, 1])] = rng.choice(
                [*'{}[]",:\\ \t\0x/', ""]
            )
        fuzzed_documents.add("".join(characters))
    cases = {document: parse_with_stdlib(document) for document in fuzzed_documents}
    check(
        lambda _: json_values.parse_json_column("x", json_values.json_array("a")).a,
        cases,
    )


def test_mismatched_array_elements_become_null_in_place(check):
    check(
        lambda _: json_values.parse_json_column("x", json_values.json_array("a.b")).a.b,
        {
            '[{"a": {"b": 1}}, 5, null, [], {"a": "flat"}, {"a": {"b": 2}}]': [
                "1",
                *[None] * 4,
                "2",
            ],
            json.dumps(['{"a": {"b": 1}}']): [None],
            "[]": [],
            '{"a": {"b": 1}}': None,
            "null": None,
        },
    )


def test_extracts_json_keys_and_strings(check):
    check(
        lambda _: json_values.object_keys("x"),
        {'{"a": null, "A": {"c": 1}}': ["a", "A"], "[]": None},
    )
    check(
        lambda _: json_values.element_keys("x"),
        {'[{"a": 1}, 2, {"a": 1, "b": []}]': ["a", "b"]},
    )
    check(
        lambda _: json_values.extract_json_strings("x", "a"),
        {'{"a": ["x", 1, null, ""]}': ["x", ""]},
    )


def test_json_schema_accepts_only_plain_keys():
    with pytest.raises(ValueError, match="plain JSON key"):
        json_values.json_object("it's")


def test_trimming_handles_unicode_whitespace(check):
    check(
        text.trimmed,
        {
            "\t\xa0a b\N{IDEOGRAPHIC SPACE}\n": "a b",
            "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        },
    )
    check(
        text.is_blank,
        {None: True, "": True, text.WHITE_SPACE: True, "\x1f": False, "0": False},
    )
    check(text.trimmed_or_null, {" a ": "a", "\t": None})
    check(text.folded, {" EN TRÁNSITO\xa0": "en tránsito"})


def test_parses_integers_strictly(check):
    valid_cases = {
        "+007": 7,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = ["", " 1", "1\n", "1.0", "1e2", "١", "1L", "+", str(2**63)]
    check(text.read_integer, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_formats_locations_and_cancel_notes(check):
    pairs = [["a", "b"], ["a", None], [None, "b"], [None, None], ["", ""]]
    locations = ["a, b", "a", None, None, ", "]
    notes = ["a - b", "a", "b", None, " - "]
    check(
        lambda x: text.format_location(x[0], x[1]),
        zip(pairs, locations),
        "array<string>",
    )
    check(
        lambda x: text.format_cancel_notes(x[0], x[1]),
        zip(pairs, notes),
        "array<string>",
    )


def test_derived_ids_are_uuids(check):
    check(lambda x: text.is_uuid(text.derive_uuid(x)), {"": True, "ñ": True})
    check(text.is_uuid, {"ABCDEF00-0000-0000-0000-00000000000a": True, "0" * 32: False})


def test_parses_timestamps_strictly_in_utc(check):
    valid_cases = {
        "2026-04-05": utc(2026, 4, 5),
        "2026-09-06 00:30:00": utc(2026, 9, 6, 0, 30),
        "2026-04-05T10:00:00.12Z": utc(2026, 4, 5, 10, 0, 0, 120_000),
        "2026-04-05T10:00:00-00:30": utc(2026, 4, 5, 10, 30),
        "2026-04-05T10:00:00+23:59": utc(2026, 4, 4, 10, 1),
        "0001-01-01": utc(1, 1, 1),
    }
    invalid_inputs = [
        "2026-02-29",
        "2026-4-5",
        "2026-04-05T10:00",
        "2026-04-05T24:00:00",
        "2026-04-05Z",
    ]
    invalid_inputs += [
        "2026-04-05T10:00:00.1234567",
        "2026-04-05T10:00:00+0300",
        "2026-04-05\n",
        "today",
    ]
    check(times.read_time, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_out_of_range_epoch_millis_are_null(check):
    cases = {
        -1: utc(1969, 12, 31, 23, 59, 59, 999_000),
        253_402_300_800_000: None,
        -(2**63): None,
    }
    check(times.from_epoch_millis, cases, "bigint")


def test_iso_formatting_matches_stdlib(check):
    boundaries = [
        utc(2026, 4, 5, 3),
        utc(2026, 9, 6, 4),
        utc(1970, 1, 1),
        utc(1900, 1, 1),
    ]
    offsets = [timedelta(seconds=seconds) for seconds in (-3600, -0.25, 0, 0.12, 1800)]
    timestamps = [boundary + offset for boundary in boundaries for offset in offsets]
    local_times = [ts.astimezone(ZoneInfo(rules.LOCAL_TIMEZONE)) for ts in timestamps]
    check(times.iso_utc, [(ts, ts.isoformat()) for ts in timestamps], "timestamp")
    check(
        times.iso_local,
        zip(timestamps, (ts.isoformat(timespec="seconds") for ts in local_times)),
        "timestamp",
    )
    check(
        times.local_date,
        zip(timestamps, (ts.date() for ts in local_times)),
        "timestamp",
    )
    check(times.utc_date, {utc(1969, 12, 31, 23, 59): date(1969, 12, 31)}, "timestamp")


def test_local_times_in_dst_gap_or_overlap_are_null(check):
    cases = {
        datetime(2026, 4, 4, 22, 59): utc(2026, 4, 5, 1, 59),
        datetime(2026, 4, 4, 23, 30): None,
        datetime(2026, 4, 5, 0, 0): utc(2026, 4, 5, 4),
        datetime(2026, 9, 6, 0, 30): None,
    }
    check(times.from_local_clock, cases, "timestamp_ntz")


def test_sliding_windows_include_start_and_exclude_end(check):
    def make_window_ends_fn(window_minutes: int):
        ends = times.sliding_window_ends(
            "x", timedelta(minutes=window_minutes), timedelta(minutes=15)
        )
        return lambda _: transform(ends, lambda end: unix_seconds(end) / 60)

    timestamps = [
        utc(1970, 1, 1) + timedelta(minutes=minute) for minute in (0, 9.99, 10, -1)
    ]
    check(
        make_window_ends_fn(20),
        zip([*timestamps, None], [[15], [15], [15, 30], [0, 15], None]),
        "timestamp",
    )
    check(make_window_ends_fn(5), zip(timestamps, [None, None, [15], [0]]), "timestamp")


@pytest.mark.parametrize(
    ("marketplace", "cases"),
    [
        (
            "fala",
            [
                (["pending", "Cancelled"], "canceled"),
                (["canceled", "ready_to_ship"], "ready_to_ship"),
                (["shipped", None, "DELIVERED"], "delivered"),
                (["returned", " shipped"], None),
                ([], None),
            ],
        ),
        (
            "walm",
            [
                (["cancelled", "created"], "Created"),
                (["creado", "Confirmado"], "Acknowledged"),
                (["enviado", "acknowledged"], "Shipped"),
                (["cancelado"], "Cancelled"),
            ],
        ),
        (
            "cenc",
            [
                (["No entregada", "shipped"], "Entregada"),
                (["EN TRÁNSITO", "ready"], "En Tránsito"),
                (["Lista\npara el despacho", "deleted"], "Lista para Despacho"),
                (["despacho lista", "pendiente", "Cancelada"], "Cancelada"),
                (["Entregado"], None),
            ],
        ),
    ],
)
def test_status_rollup_selects_highest_priority(check, marketplace, cases):
    check(
        lambda x: roll_up_status(x, rules.STATUS_PRIORITIES[marketplace]),
        cases,
        "array<string>",
    )


def test_marketplace_status_mapping_overrides_generic_mapping(check):
    cases = [
        (["acknowledged", "walm"], "ready_to_ship"),
        (["acknowledged", "meli"], "pending"),
        ([" EN TRÁNSITO", "cenc"], "in_transit"),
        (["EN TRÁNSITO", "meli"], "dispatched"),
        (["en transito", "cenc"], "pending"),
        ([None, "cenc"], "pending"),
    ]
    check(lambda x: BUILT_IN_STATUSES.normalize(x[0], x[1]), cases, "array<string>")


def test_json_that_escapes_parser_envelope_is_malformed(spark):
    # Synthetic, deliberately corrupted documents.
    suffixes = [
        ",null]}",
        ",null]} junk",
        ',null],"doc":[{"a":"1"}',
        ',{"a":"1"}]}',
        ',"1"]',
    ]
    rows = [
        (doc + suffix,)
        for doc in ('{"a":"1","b":["1"]}', '[{"a":"1"}]')
        for suffix in suffixes
    ]
    parsed_df = spark.createDataFrame(rows, "body string").select(
        json_values.parse_json_column("body", json_values.json_object("a")).a,
        json_values.parse_json_column("body", json_values.json_array("a")),
        json_values.parse_json_record("body", json_values.json_object("a")),
        json_values.object_keys("body"),
        json_values.element_keys("body"),
        json_values.extract_json_strings("body", "b"),
    )
    assert parsed_df.collect() == [(None,) * 6] * len(rows)

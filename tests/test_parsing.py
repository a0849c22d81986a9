"""Message-text parsing and the quarantine reasons, on made-up lines."""

from __future__ import annotations

from clickpulse.sources.topic import click_line_rejects, ingest_clicks, parse_click_lines
from tests.builders import click_lines, rows_of

# Message lines below, including the deliberately malformed ones, are made up for the test.
ACCEPTED = [
    ("7;1000", ("7", 1000)),
    ("7;2000;extra", ("7", 2000)),
    (";3000", ("", 3000)),
    ("007;+4000", ("007", 4000)),
    ("7;-1000", ("7", -1000)),
    (" 7;5000", (" 7", 5000)),
    ("gÜest_7;6000;" + "x" * 4000, ("gÜest_7", 6000)),
    ("7;-62135596800000", ("7", -62135596800000)),
    ("7;253402300799999", ("7", 253402300799999)),
]

REJECTED = [
    (None, "null_value"),
    ("", "no_separator"),
    ("7", "no_separator"),
    ("7,1000", "no_separator"),
    ("7; 6000", "bad_time"),
    ("7;7000\n", "bad_time"),
    ("7;1.5", "bad_time"),
    ("7;abc", "bad_time"),
    ("7;", "bad_time"),
    ("7;１２", "bad_time"),
    ("7;+-1", "bad_time"),
    ("7;9223372036854775808", "out_of_range"),
    ("7;9223372036854775807", "out_of_range"),
    ("7;253402300800000", "out_of_range"),
    ("7;-62135596800001", "out_of_range"),
]


def _lines(spark):
    values = [v for v, _ in ACCEPTED] + [v for v, _ in REJECTED]
    return click_lines(spark, [(v, 0, i, 1000 + i) for i, v in enumerate(values)])


def test_valid_lines_parse_exactly(spark):
    parsed = parse_click_lines(_lines(spark))
    assert rows_of(parsed, "user_id", "ts_ms") == sorted(expected for _, expected in ACCEPTED)


def test_every_other_line_is_quarantined_with_its_first_reason(spark):
    rejects = click_line_rejects(_lines(spark))
    assert sorted(rows_of(rejects, "value", "reason"), key=str) == sorted(REJECTED, key=str)


def test_parsed_and_rejected_rows_make_up_the_input(spark):
    lines = _lines(spark)
    assert parse_click_lines(lines).count() + click_line_rejects(lines).count() == lines.count()


def test_ingest_counts_each_message_once_and_keeps_retries(spark):
    lines = click_lines(spark, [
        ("a;1000", 0, 1, 10), ("a;1000", 0, 1, 10),      # a redelivered copy
        ("a;1000", 0, 2, 20),                             # a producer retry at a new offset
        ("b;2000", 1, 1, 30), ("b;x", 1, 2, 40),
        ("c;3000", 0, 3, 50, "c", "site-clicks-canary"),  # another topic
    ])
    assert rows_of(ingest_clicks(lines), "user_id", "ts_ms", "msg_offset") == [
        ("a", 1000, 1), ("a", 1000, 2), ("b", 2000, 1)]

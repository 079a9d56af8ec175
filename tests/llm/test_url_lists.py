"""Tests for validity intervals and the as-of join against hand-computed results and log replay. URLs are synthetic."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from farehouse.llm.url_lists import ACTIONS, screen_captures, build_validity_intervals
from tests.compare import assert_rows
from tests.made_up import make_df


def day(number: int | None) -> dt.datetime | None:
    return (
        None if number is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=number)
    )


def make_intervals_df(spark, entries):
    schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return build_validity_intervals(
        make_df(
            spark, schema, [(*entry[:3], *map(day, entry[3:])) for entry in entries]
        )
    )


def make_captures_df(spark, rows):
    return make_df(
        spark,
        "url string, fetched_at timestamp",
        [(url, day(fetch_day)) for url, fetch_day in rows],
    ).repartition(3)


def test_entry_is_valid_until_expired_or_superseded(spark):
    entries = [
        ("spam", "a.com", "block", None, None),
        ("spam", "HTTP://A.com./", "remove", 2, None),
        *[("spam", "a.com", "BLOCK", 4, 6)] * 2,
        ("spam", "a.com", "allow", 4, None),
        ("spam", "a.com", "block", 8, 7),
        (None, "a.com/x/", "allow", 1, None),
        *(("spam", pattern, "block", 1, None) for pattern in (None, "", "/path")),
        *(("spam", "a.com", action, 1, None) for action in (None, "maybe")),
    ]
    expected = [
        ("spam", "a.com", "block", None, day(2), 2, 0),
        ("spam", "a.com", "block", day(4), day(6), 2, 0),
        (None, "a.com/x", "allow", day(1), None, 2, 1),
    ]
    assert_rows(make_intervals_df(spark, entries), expected)


def test_entries_match_by_url_pattern_and_validity_interval(spark):
    entries = [
        ("ads", "example.com/ads", "block", 10, 20),
        ("ads", "bad.org", "block", 10, None),
        (None, "good.bad.org", "allow", None, None),
        ("ads", "[::1]/page?id=1", "block", 0, None),
    ]
    expected_blocked = {
        ("https://user:x@WWW.Example.com.:8080//a/../%61ds/./1.gif#top", 10): True,
        (" example.com/ads?x=%zz\n", 19): True,
        ("example.com/ads/" + "deep/" * 5000, 15): True,
        ("example.com/ads", 9): False,
        ("example.com/ads", 20): False,
        ("example.com/ads", None): False,
        ("example.com/adsl", 15): False,
        ("notexample.com/ads", 15): False,
        ("http://example.net/?to=x@bad.org", 15): False,
        ("bad.org", None): True,
        ("http://a.good.bad.org/", 15): False,
        ("http://[::1]:80/page?id=1", 15): True,
        ("http://[::1]/page?id=12", 15): False,
        (None, 15): False,
        ("", None): False,
    }
    captures_df = make_captures_df(spark, [*expected_blocked] * 2).selectExpr(
        "*", "'stale' AS blocked", "1 AS `fetch`", "2 AS pattern"
    )
    screened_df = screen_captures(captures_df, make_intervals_df(spark, entries))
    assert screened_df.columns == [
        *captures_df.columns,
        "active_entries",
        "deciding_entry",
    ]
    expected = [
        (url, day(fetch_day), is_blocked, 1, 2)
        for (url, fetch_day), is_blocked in expected_blocked.items()
    ]
    assert_rows(screened_df.select(captures_df.columns), expected * 2)


def test_skewed_host_with_long_history_matches_log_replay(large_scale):
    rng = random.Random(0)
    patterns = ["hot.com", "hot.com/a", "www.hot.com", "www.hot.com/a/b", "cold.org"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            start + rng.choice([1, 5, 999]),
        )
        for start in rng.choices(range(100), k=200)
    ]
    rows = [(f"{rng.choice(patterns)}/{i}", rng.randrange(110)) for i in range(600)]

    def replay_log(url: str, fetch_day: int) -> tuple:
        history = [e for e in entries if f"{e[1]}/" in url and e[3] <= fetch_day]
        history.sort(key=lambda e: (e[3], ACTIONS.index(e[2]), e[4]))
        active = [
            e
            for e in {entry[:2]: entry for entry in history}.values()
            if e[2] != "remove" and fetch_day < e[4]
        ]
        deciding_entry = max(
            active,
            key=lambda e: (e[1].count("."), e[1].count("/"), e[2], e[0]),
            default=(None,) * 3,
        )
        return url, deciding_entry[2] == "block", len(active), *deciding_entry[:2]

    screened_df = screen_captures(
        make_captures_df(large_scale, rows), make_intervals_df(large_scale, entries)
    )
    result_df = screened_df.select(
        "url",
        "blocked",
        "active_entries",
        "deciding_entry.list_name",
        "deciding_entry.pattern",
    )
    assert_rows(result_df, [replay_log(*row) for row in rows])


@pytest.mark.parametrize(
    ("rows", "entries"),
    [([], [("ads", "a.com", "block", 1, None)]), ([("a.com", 1)], [])],
)
def test_empty_input_blocks_no_captures(spark, rows, entries):
    screened_df = screen_captures(
        make_captures_df(spark, rows), make_intervals_df(spark, entries)
    )
    assert_rows(screened_df.select("blocked"), [(False,)] * len(rows))

"""Test running totals, as-of joins, intervals, sessions and quantiles against brute-force results.

The rows are random, with one hot key, a null key and many ties, so keys span several blocks.
"""

import itertools
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.operators.asof import asof_join
from emberlake.operators.intervals import count_concurrent_intervals, merge_intervals
from emberlake.operators.quantiles import (
    histogram,
    quantile,
    with_ranks,
    with_ranks_in_blocks,
)
from emberlake.operators.ranking import first_rows, top_k
from emberlake.operators.running import add_running_totals
from emberlake.operators.sessions import with_sessions
from emberlake.operators.subtotals import compute_subtotals
from tests.support import at, rows, table

KEYS = ["hot"] * 6 + ["a", "b", None]


def group_by_key(records) -> dict:
    groups = defaultdict(list)
    for key, *rest in records:
        groups[key].append(tuple(rest))
    return groups


@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals(spark, include_current):
    rng = Random(1)
    data = [
        (rng.choice(KEYS), n, rng.choice([None, None, -3, 1, 8])) for n in range(300)
    ]
    expected = []
    for group in group_by_key(data).values():
        for index, (position, _) in enumerate(group):
            window = [
                value
                for _, value in group[: index + include_current]
                if value is not None
            ]
            expected.append(
                (position, sum(window) if window else None, max(window, default=None))
            )
    aggregations = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    source_df = table(spark, data, "key string, position int, value int")
    result_df = add_running_totals(
        source_df, ["key"], ["position"], aggregations, include_current=include_current
    )
    assert rows(result_df, "position", "total", "peak") == sorted(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, forward):
    rng = Random(2)
    timestamps = [None, *map(at, range(25))]
    left_rows, events = (
        [(rng.choice(KEYS), n, rng.choice(timestamps)) for n in range(size)]
        for size in (200, 40)
    )

    def find_nearest_event(key, ts):
        candidates = [
            (abs(event_ts - ts), event_id)
            for event_key, event_id, event_ts in events
            if event_key == key
            and ts
            and event_ts
            and (event_ts >= ts if forward else event_ts <= ts)
        ]
        return min(candidates)[1] if candidates else None

    result_df = asof_join(
        table(spark, left_rows, "key string, id int, time timestamp"),
        table(spark, events, "key string, number int, time timestamp"),
        ["key"],
        row_id="id",
        row_time="time",
        event_time="time",
        prefer=["number"],
        name="event",
        forward=forward,
    )
    assert rows(result_df, "id", "event.number") == [
        (n, find_nearest_event(key, ts)) for key, n, ts in left_rows
    ]


@pytest.fixture(
    params=[(1, 2, 3), (1, 1, 1, 2, 2, 3, 3, 3, 150)], ids=["short", "some long"]
)
def intervals(request) -> list[tuple]:
    rng = Random(3)
    starts = [rng.randrange(900) for _ in range(250 if max(request.param) < 9 else 90)]
    return [
        (rng.choice(KEYS), start, start + rng.choice(request.param)) for start in starts
    ]


def test_merge_intervals(spark, intervals):
    expected = set()
    for key, spans in group_by_key(intervals).items():
        periods = []
        for start, end in sorted(spans):
            if periods and start <= periods[-1][1]:
                periods[-1] = (
                    periods[-1][0],
                    max(end, periods[-1][1]),
                    periods[-1][2] + 1,
                )
            else:
                periods.append((start, end, 1))
        expected |= {(key, *period) for period in periods}
    source_df = table(spark, intervals, "key string, start int, end int")
    actual = rows(
        merge_intervals(source_df, ["key"], "start", "end", {"size": (F.sum, F.lit(1))})
    )
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_count_concurrent_intervals(spark, intervals):
    expected = {
        (key, ts, sum(s == ts for s, _ in spans), sum(s <= ts < e for s, e in spans))
        for key, spans in group_by_key(intervals).items()
        for ts, _ in spans
    }
    source_df = table(spark, intervals, "key string, start int, end int")
    assert (
        set(rows(count_concurrent_intervals(source_df, ["key"], "start", "end")))
        == expected
    )


def test_session_ends_only_when_gap_is_exceeded(spark):
    timestamps = [at(-10), at(0), at(0), at(10), at(20, microseconds=1), at(29), at(60)]
    data = [("a", n, ts) for n, ts in enumerate(timestamps)] + [
        ("b", 7, at(15)),
        (None, 8, at(15)),
    ]
    result_df = with_sessions(
        table(spark, data, "key string, id int, time timestamp"),
        ["key"],
        time="time",
        gap=timedelta(minutes=10),
        label="id",
        name="session",
    )
    sessions = [
        session[1:]
        for session in rows(result_df, "id", "session.label", "session.size")
    ]
    assert sessions == [(0, 4)] * 4 + [(4, 2)] * 2 + [(6, 1), (7, 1), (None, None)]


@pytest.mark.parametrize("rank", [with_ranks, with_ranks_in_blocks])
def test_quantiles_are_exact(spark, rank):
    rng = Random(4)
    probabilities = [0, 0.5, 0.9, 0.99, 1]
    data = [(rng.choice(KEYS), rng.choice([None, *range(-9, 60)])) for _ in range(400)]
    counts_df = histogram(table(spark, data, "key string, n long"), ["key"], F.col("n"))
    actual = dict(
        rows(
            rank(counts_df, ["key"])
            .groupBy("key")
            .agg(F.array(*map(quantile, probabilities)))
        )
    )
    for key, values in group_by_key(data).items():
        non_null_values = [value for (value,) in values if value is not None]
        assert actual[key] == pytest.approx(np.quantile(non_null_values, probabilities))


def test_top_k_per_group_and_overall(spark):
    source_df = table(
        spark, itertools.product([None, "a"], [3, 1, 2]), "key string, n int"
    )
    expected = [(None, 1, 1), (None, 2, 2), ("a", 1, 1), ("a", 2, 2)]
    assert rows(top_k(source_df, ["key"], ["n"], 2, "rank")) == expected
    assert rows(first_rows(source_df, ["key", "n"], 2, "rank")) == expected[:2]


def test_subtotals_distinguish_null_key_from_grand_total(spark):
    source_df = table(spark, [(None, 1), ("a", 2)], "key string, n long")
    levels = {"key": ("key",), "all": ()}
    expected = [("all", None, 3), ("key", None, 1), ("key", "a", 2)]
    assert rows(compute_subtotals(source_df, levels, "level")) == expected
    assert rows(compute_subtotals(source_df.limit(0), levels, "level")) == [
        ("all", None, 0)
    ]

"""Property-based tests comparing sequence, interval, running total and graph operators with brute-force results."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsmetrics.catalog import QUERIES
from opsmetrics.operators import ordered
from opsmetrics.operators.graph import connected_components, resolve_roots
from opsmetrics.operators.intervals import (
    find_consecutive_days,
    flatten_intervals,
    compute_concurrency_deltas,
    find_overlapping_days,
    compute_peak_concurrency,
)
from opsmetrics.operators.ordered import Timeline, top_k, with_history, with_next
from opsmetrics.operators.running import cumulative_total, fill_missing_days
from opsmetrics.specs import load_spec_sql
from tests.odd_tables import generate_edge_case_records
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    force_shuffle_partitions,
    write_sources,
)

ORDERED_QUERIES = [
    "readmissions_30_day",
    "leave_of_absence_intervals",
    "bed_turnover_times",
    "census_bed_stays",
    "denial_repeat_chains",
]
KEYS = st.sampled_from([None, 1, 2])
NULLABLE_SMALL_INTS = st.none() | st.integers(0, 12)
KEY_VALUE_ROWS = st.lists(st.tuples(KEYS, NULLABLE_SMALL_INTS), min_size=8, max_size=30)
SPANS = st.lists(
    st.tuples(KEYS, NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS), min_size=10, max_size=40
)


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2024, 2, 22) + timedelta(days=offset)


def find_consecutive_runs(offsets) -> list[list[int]]:
    """Group the distinct offsets into maximal runs of consecutive integers."""
    grouped = groupby(enumerate(sorted(set(offsets))), lambda pair: pair[1] - pair[0])
    return [[offset for _, offset in run] for _, run in grouped]


def count_spans_per_day(spans, key) -> dict[int, int]:
    """Return the number of spans for ``key`` on each covered day."""
    covered_days = [
        n
        for k, start, end in spans
        if k == key and None not in (start, end)
        for n in range(start, end + 1)
    ]
    return {offset: covered_days.count(offset) for offset in covered_days}


def make_spans_df(spark, spans):
    return make_df(
        spark,
        "k int, a date, b date",
        *[(key, day(start), day(end)) for key, start, end in spans],
    )


@pytest.mark.parametrize("max_group_rows", [1000, 0, 4])
@given(rows=KEY_VALUE_ROWS)
def test_lead_lag_and_row_number_are_independent_of_group_splitting(
    spark, monkeypatch, max_group_rows, rows
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", max_group_rows)
    df = make_df(
        spark, "n int, k int, v int", *[(n, *row) for n, row in enumerate(rows)]
    )
    timeline = Timeline(df, ["k"], ["n"])
    expected = []
    for n, (key, _) in enumerate(rows):
        group_indices = [i for i, row in enumerate(rows) if row[0] == key]
        previous_values = [
            rows[i][1] for i in group_indices if i < n and rows[i][1] is not None
        ]
        next_index = min((i for i in group_indices if i > n), default=None)
        expected.append(
            (
                n,
                next_index,
                group_indices.index(n) + 1,
                len(group_indices),
                previous_values[-1] if previous_values else None,
            )
        )
    result = with_history(with_next(df, timeline, ["n"]), timeline, F.col("v"))
    with force_shuffle_partitions(spark, 3):
        assert (
            collect_sorted_rows(
                result, "n", "next.n", "position", "group_size", "previous"
            )
            == expected
        )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_ordered_queries_match_sql_when_groups_are_split(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 0)
    folder = write_sources(tmp_path, **generate_edge_case_records(seed=2))
    with force_shuffle_partitions(spark, 12):
        assert (
            assert_matches_sql(
                QUERIES[name](spark, folder), load_spec_sql(name), folder
            )
            > 0
        )


def test_top_k_returns_highest_ranked_rows_per_group(spark):
    df = make_df(spark, "k int, v int", (1, 5), (1, 7), (1, 6), (None, 1))
    assert collect_sorted_rows(top_k(df, ["k"], [F.desc("v")], 2, "rank")) == [
        (None, 1, 1),
        (1, 6, 2),
        (1, 7, 1),
    ]


@given(spans=SPANS)
def test_flatten_intervals_covers_each_day_once_with_overlap_depth(spark, spans):
    intervals = flatten_intervals(
        make_spans_df(spark, spans), ["k"], "a", "b"
    ).collect()
    for key in (None, 1, 2):
        key_intervals = [row for row in intervals if row.k == key]
        daily_depths = [
            (n, row.depth)
            for n in range(-1, 14)
            for row in key_intervals
            if row.first_date <= day(n) <= row.last_date
        ]
        assert daily_depths == sorted(count_spans_per_day(spans, key).items())


@given(spans=SPANS)
@example(
    spans=[(1, 0, 3), (1, 3, 6), (1, 7, 9), (2, 0, 9), (2, 1, 2), (2, 3, 4), (2, 3, 4)]
)
def test_overlaps_are_consecutive_days_covered_by_multiple_spans(spark, spans):
    expected = set()
    for key in (None, 1, 2):
        depth_by_day = count_spans_per_day(spans, key)
        for run in find_consecutive_runs(
            offset for offset in depth_by_day if depth_by_day[offset] > 1
        ):
            expected.add(
                (
                    key,
                    day(run[0]),
                    day(run[-1]),
                    len(run),
                    max(map(depth_by_day.get, run)),
                )
            )
    overlaps = find_overlapping_days(
        make_spans_df(spark, spans), ["k"], "a", "b"
    ).collect()
    assert (set(overlaps), len(overlaps)) == (expected, len(expected))


@given(
    stays=st.lists(
        st.tuples(st.integers(-8, 40), st.none() | st.integers(0, 20)),
        min_size=5,
        max_size=25,
    )
)
def test_peak_concurrency_reports_earliest_timestamp_with_most_open_intervals(
    spark, stays
):
    def tick_to_timestamp(tick: int) -> datetime:
        """Convert a tick to a timestamp, with eight ticks per day and two per hour."""
        return datetime.combine(
            day(tick // 8), time(hour=tick % 8 // 2, minute=tick % 2 * 30)
        )

    intervals = [
        (
            tick_to_timestamp(start),
            None if length is None else tick_to_timestamp(start + length),
        )
        for start, length in stays
    ]
    expected = []
    for offset in (0, 1, 3, 9):
        timestamps = [tick_to_timestamp(8 * offset + tick) for tick in range(8)]
        counts = [
            sum(start <= ts < (end or datetime.max) for start, end in intervals)
            for ts in timestamps
        ]
        expected.append(
            (
                1,
                day(offset),
                counts[0],
                max(counts),
                timestamps[counts.index(max(counts))],
            )
        )
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", *intervals).withColumn(
        "k", F.lit(1)
    )
    calendar_df = make_df(spark, "calendar_date date", *[(row[1],) for row in expected])
    assert (
        sorted(
            compute_peak_concurrency(
                compute_concurrency_deltas(df, ["k"], F.col("a"), F.col("b")),
                ["k"],
                calendar_df,
            ).collect()
        )
        == expected
    )


def test_fill_missing_days_adds_calendar_dates_and_preserves_existing_rows(spark):
    daily_df = make_df(
        spark,
        "k int, calendar_date date, v int",
        (None, "2024-01-01", 5),
        (1, "2024-01-02", 7),
    )
    calendar_df = make_df(spark, "calendar_date date", ("2024-01-02",))
    assert collect_sorted_rows(fill_missing_days(daily_df, ["k"], calendar_df)) == [
        (None, "2024-01-01", 5, False),
        (None, "2024-01-02", None, True),
        (1, "2024-01-02", 7, True),
    ]
    assert collect_sorted_rows(
        fill_missing_days(daily_df.drop("k").limit(0), [], calendar_df)
    ) == [("2024-01-02", None, True)]


@given(offsets=st.lists(st.integers(0, 12), min_size=4, max_size=15))
def test_find_consecutive_days_splits_on_gaps_and_ignores_duplicates(spark, offsets):
    df = make_df(spark, "k int, day date", *[(1, day(offset)) for offset in offsets])
    expected = [
        (1, str(day(run[0])), str(day(run[-1])), len(run))
        for run in find_consecutive_runs(offsets)
    ]
    assert collect_sorted_rows(find_consecutive_days(df, ["k"], "day")) == expected


@given(
    sales=st.lists(
        st.tuples(
            KEYS, NULLABLE_SMALL_INTS, st.none() | st.integers(-3, 9), st.booleans()
        ),
        min_size=6,
        max_size=25,
    ),
    shown=st.sets(st.integers(1, 14), min_size=3),
)
def test_running_total_sums_through_each_visible_period_end(spark, sales, shown):
    def sum_or_none(values):
        non_null_values = [value for value in values if value is not None]
        return sum(non_null_values) if non_null_values else None

    last_sale_offset = max(
        (offset for _, offset, _, _ in sales if offset is not None), default=-1
    )
    filtered_sales = [
        (key, offset, units)
        for key, offset, units, is_included in sales
        if is_included and offset in range(1, 15)
    ]
    expected = set()
    for key in {key for key, _, _ in filtered_sales}:
        key_sales = [(offset, units) for k, offset, units in filtered_sales if k == key]
        for grain, get_period in {
            "day": day,
            "month": lambda n: day(n).month,
            "all": lambda _: 0,
        }.items():
            for period in (
                list(days) for _, days in groupby(sorted(shown), get_period)
            ):
                period_total = sum_or_none(
                    units for offset, units in key_sales if offset in period
                )
                running_total = sum_or_none(
                    units
                    for offset, units in key_sales
                    if offset <= period[-1] and period[0] <= last_sale_offset
                )
                expected.add(
                    (
                        key,
                        grain,
                        day(period[0]),
                        day(period[-1]),
                        period_total,
                        running_total,
                    )
                )

    totals = cumulative_total(
        make_df(
            spark,
            "k int, sold date, units int, kept boolean",
            *[(k, day(n), *rest) for k, n, *rest in sales],
        ),
        make_df(
            spark, "calendar_date date", *[(day(offset),) for offset in range(1, 15)]
        ),
        "sold",
        "units",
        by=["k"],
        grains=["day", "month", "all"],
        where=F.col("kept"),
        visible=F.col("calendar_date").isin([day(offset) for offset in shown]),
    )
    result = totals.drop("last_fact_date").collect()
    assert (set(result), len(result)) == (expected, len(expected))


def test_running_total_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        cumulative_total(
            spark.range(0), spark.range(0), "id", "id", grains=["fortnight"]
        )


@given(pointers=st.dictionaries(st.integers(0, 14), st.integers(0, 15), min_size=8))
@example(
    pointers={
        **{node: node + 1 for node in range(70)},
        100: 101,
        101: 102,
        102: 100,
        103: 100,
    }
)
def test_resolve_roots_handles_any_depth_and_detects_cycles(spark, pointers):
    pointers = {node: parent for node, parent in pointers.items() if node != parent}
    expected = []
    for node in sorted(pointers):
        path = [node]
        while path[-1] in pointers and len(path) <= len(pointers):
            path.append(pointers[path[-1]])
        expected.append(
            (node, None, None)
            if path[-1] in pointers
            else (node, path[-1], len(path) - 1)
        )
    roots_df = resolve_roots(make_df(spark, "node int, parent int", *pointers.items()))
    assert collect_sorted_rows(roots_df, "node", "root", "depth") == expected


@given(
    edges=st.lists(
        st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS), min_size=6, max_size=16
    )
)
@example(edges=[(node * 37 % 101, (node + 1) * 37 % 101) for node in range(100)])
def test_connected_components_are_labeled_by_min_node_id(spark, edges):
    component_by_node: dict[int, set[int]] = {}
    for src, dst in (edge for edge in edges if None not in edge):
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a int, b int", *edges)),
            "node",
            "component",
        )
        == expected
    )

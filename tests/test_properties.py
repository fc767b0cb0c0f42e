"""Laws of the operators on small random tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardroom.operators import calendar_pivot, distinct_counts, top_with_ties, within

SCHEMA = "event_id long, player_id long, event_type string, event_time timestamp_ntz"

times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2022, 12, 31)))
rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 30)), st.one_of(st.none(), st.integers(1, 5)),
              st.sampled_from(["CALL", "FOLD", "call", None]), times),
    min_size=0, max_size=40,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_pivot_cells_sum_to_row_count_and_double_with_the_input(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    for unit in ("month", "year"):
        wide = calendar_pivot(df, "event_type", "event_time", unit)
        cells = [c for c in wide.columns if c != "event_type"]
        total = sum((r[c] or 0) for r in wide.collect() for c in cells)
        assert total == len(data)
        doubled = calendar_pivot(df.unionByName(df), "event_type", "event_time", unit)
        assert sorted(map(tuple, doubled.collect()), key=str) == sorted(
            (tuple([r[0]] + [None if r[c] is None else 2 * r[c] for c in cells]) for r in wide.collect()), key=str)


@SETTINGS
@given(rows)
def test_distinct_counts_ignore_repeats_and_ties_keep_every_maximum(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    counts = distinct_counts(df, "player_id", "event_id", "n")
    again = distinct_counts(df.unionByName(df), "player_id", "event_id", "n")
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    expected = {}
    for event_id, player, _, _ in data:
        expected.setdefault(player, set())
        if event_id is not None:
            expected[player].add(event_id)
    best = max((len(v) for v in expected.values()), default=None)
    top = {(r[0], r[1]) for r in top_with_ties(counts, "n").collect()}
    assert top == {(p, len(v)) for p, v in expected.items() if len(v) == best}


@SETTINGS
@given(rows, st.datetimes(min_value=dt.datetime(2019, 6, 1), max_value=dt.datetime(2022, 6, 1)))
def test_adjacent_ranges_split_rows_exactly(spark, data, middle):
    df = spark.createDataFrame(data, SCHEMA)
    start, end = "2019-01-01", "2023-01-01"
    mid = middle.strftime("%Y-%m-%d %H:%M:%S")
    whole = within(df, "event_time", start, end).count()
    assert within(df, "event_time", start, mid).count() + within(df, "event_time", mid, end).count() == whole
    assert whole == df.where(F.col("event_time").isNotNull()).count()

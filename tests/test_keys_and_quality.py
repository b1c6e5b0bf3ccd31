"""Surrogate keys and constraint checks."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerforge.functions.keys import assign_surrogate_keys
from ledgerforge.operators import quality


def test_surrogate_keys_are_dense_above_base_and_stable(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    keyed = assign_surrogate_keys(df, "sk", ["k"], 1000, buckets=8)
    keys = sorted(r.sk for r in keyed.collect())
    assert keys == list(range(1001, 1501))
    again = assign_surrogate_keys(df.repartition(3), "sk", ["k"], 1000, buckets=8)
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, again.collect()))


def test_single_bucket_equals_global_row_number(spark):
    df = spark.range(0, 50).select((49 - F.col("id")).alias("k"))
    keyed = assign_surrogate_keys(df, "sk", ["k"], 0, buckets=1)
    expected = df.withColumn("sk", F.row_number().over(Window.orderBy("k")))
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, expected.collect()))


def test_quality_checks(spark):
    t = dt.datetime
    dim = spark.createDataFrame(
        [(1, 10, t(2020, 1, 1), t(2021, 1, 1), False), (2, 10, t(2020, 6, 1), None, True), (3, 10, t(2022, 1, 1), None, True),
         (4, 11, t(2020, 1, 1), t(2021, 1, 1), False), (5, 11, t(2021, 1, 1), None, True)],
        "sk long, id long, effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean",
    )
    assert [(r.id, r.n_current) for r in quality.check_single_current(dim, "id").collect()] == [(10, 2)]
    overlaps = sorted((r.id, r.from_a, r.from_b) for r in quality.check_version_overlap(dim, "id", "sk").collect())
    assert overlaps == [(10, t(2020, 1, 1), t(2020, 6, 1)), (10, t(2020, 6, 1), t(2022, 1, 1))]
    child = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "cid long, ref long")
    parent = spark.createDataFrame([(10,), (10,)], "ref long")
    assert [r.cid for r in quality.check_foreign_key(child, parent, "ref", "ref").collect()] == [2]
    nulls = {r.column_name: r.n_null for r in quality.check_not_null(child, ["cid", "ref"]).collect()}
    assert nulls == {"cid": 0, "ref": 1}
    text = spark.createDataFrame([(1, "é" * 101), (2, None), (3, "ok")], "id long, name string")
    assert [(r.row_id, r.length) for r in quality.check_max_length(text, "id", {"name": 100}).collect()] == [(1, 101)]
    dup = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d")], "k long, v string")
    assert sorted((r.k, r.n_rows, r.n_distinct) for r in quality.check_unique_key(dup, ["k"]).collect()) == [(1, 2, 1), (2, 2, 2)]


def test_state_holds_the_latest_row_of_each_id(spark):
    from ledgerforge.sources.extracts import state_as_of

    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 7, 1), dt.date(2026, 1, 1)
    rows = [(1, "a", d1), (2, "b", d1), (1, "a2", d2), (3, "c", d2), (3, "c", d2), (2, "b3", d3), (4, "d", d3)]
    extracts = spark.createDataFrame(rows, "id long, v string, extract_date date")
    full = state_as_of(extracts, "id", d3)
    assert sorted(tuple(r) for r in state_as_of(extracts, "id", d2).collect()) == [(1, "a2", d2), (2, "b", d1), (3, "c", d2)]
    assert sorted(tuple(r) for r in full.collect()) == [(1, "a2", d2), (2, "b3", d3), (3, "c", d2), (4, "d", d3)]


def test_state_is_sorted_only_after_rows_are_dealt_out_by_id(spark, capsys):
    from ledgerforge.sources.extracts import state_as_of

    day = dt.date(2025, 1, 1)
    rows = [(1, "a", None, day), (1, "b", None, day), (1, "b", 2, day), (None, None, 1, day)]
    extracts = spark.createDataFrame(rows, "id long, v string, n int, extract_date date")
    state = state_as_of(extracts, "id", day)
    state.explain()
    dealt_out_from = capsys.readouterr().out.split("Exchange hashpartitioning(id", 1)[1]
    assert "Sort" not in dealt_out_from
    assert Counter(tuple(r) for r in state.collect()) == Counter([(1, "b", 2, day), (None, None, 1, day)])


def test_values_out_of_range_or_not_allowed(spark):
    amounts = spark.createDataFrame(
        [(1, Decimal("99.99")), (2, Decimal("100.00")), (3, Decimal("-100.00")), (4, None)], "id long, amount decimal(21,2)"
    )
    found = quality.check_decimal_range(amounts, "id", "amount", "decimal(4,2)").collect()
    assert sorted((r.row_id, r.column_name, r.value) for r in found) == [(2, "amount", "100.00"), (3, "amount", "-100.00")]
    states = spark.createDataFrame([(1, "on"), (2, "On"), (3, None)], "id long, state string")
    found = quality.check_allowed_values(states, "id", "state", ["on", "off"]).collect()
    assert sorted((r.row_id, r.value) for r in found) == [(2, "On"), (3, None)]


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "run_id long, status string")
    out = quality.with_defaults(df, {"status": F.lit("Running"), "is_current": F.lit(True)}).first()
    assert (out.status, out.is_current) == (None, True)

"""Tests comparing DataFrame operators with plain Spark or Python equivalents."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthstat.operators import trends
from hearthstat.operators.joins import HotKeys, null_safe_left_join, salted_join
from hearthstat.operators.merge import upsert
from hearthstat.operators.ranking import with_total_and_rank
from hearthstat.operators.reshape import (
    explode_cells,
    first_in_sheet,
    pivot_aggregates,
    pack_cells,
)
from hearthstat.operators.rollup import aggregate_with_region_total
from hearthstat.operators.sizes import is_broadcastable
from tests.support.compare import assert_rows

DIGITS = st.integers(0, 9)


def make_keyed_df(spark, num_rows, key_expr, value_col):
    return spark.range(0, num_rows, 1, 16).select(
        F.expr(key_expr).alias("key"), F.col("id").alias(value_col)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, without_broadcast, how):
    left_df = make_keyed_df(
        spark,
        600,
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN id ELSE id % 8 END",
        "a",
    )
    right_df = make_keyed_df(
        spark,
        200,
        "CASE WHEN id < 20 THEN 1 WHEN id < 90 THEN 2 WHEN id < 130 THEN NULL ELSE id END",
        "b",
    )
    assert_rows(
        salted_join(left_df, right_df, ["key"], how, right_repeats=True),
        left_df.join(right_df, "key", how).collect(),
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, without_broadcast, hot_side
):
    skewed_df = make_keyed_df(spark, 9000, "if(id % 3 = 0, 0, id)", "a").select("key")
    unique_df = make_keyed_df(spark, 9000, "id", "b")
    join_inputs = (
        (skewed_df, unique_df) if hot_side == "left" else (unique_df, skewed_df)
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        by_partition = salted_join(*join_inputs, ["key"], right_repeats=True).groupBy(
            F.spark_partition_id()
        )
        hot_key_counts = [
            row[1] for row in by_partition.agg(F.count_if(F.col("key") == 0)).collect()
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(hot_key_counts) == 3000
    assert max(hot_key_counts) <= 1600


def test_null_safe_left_join_matches_null_keys(spark):
    parts_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("b", 3)], "key string, part int"
    )
    totals_df = spark.createDataFrame([(None, 10), ("a", 20)], "key string, total int")
    assert_rows(
        null_safe_left_join(parts_df, totals_df, ["key"]),
        [(None, 1, 10), ("a", 2, 20), ("b", 3, None)],
    )


def test_rollup_distinguishes_null_key_from_total_row(spark):
    df = spark.createDataFrame(
        [(2020, None, 1), (2020, "King", 2)], "year int, county string, units int"
    )
    totals_df = aggregate_with_region_total(df, ["year"], "county", [F.sum("units")])
    assert_rows(
        totals_df,
        [(2020, None, False, 1), (2020, "King", False, 2), (2020, None, True, 3)],
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "b"]), DIGITS, st.none() | DIGITS),
        min_size=60,
    )
)
def test_blockwise_lag_matches_window_lag(spark, values):
    indexed_rows = [(*row, n) for n, row in enumerate(values)]
    df = spark.createDataFrame(
        indexed_rows, "series string, block int, value int, n int"
    )
    window_lag = F.lag("value").over(Window.partitionBy("series").orderBy("block", "n"))
    assert_rows(
        trends.with_lag(df, "value", ["series"], ["block"], ["n"]),
        df.select("*", window_lag).collect(),
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1980, 2020), st.integers(-50, 50).map(float), min_size=2
    )
)
def test_interpolated_changes_sum_to_last_minus_first(spark, observed):
    df = spark.createDataFrame(
        [("a", *entry) for entry in observed.items()],
        "place string, year int, total double",
    )
    changes_df = trends.with_changes(
        trends.interpolate_missing_years(df, ["place"], "total"),
        ["place"],
        ["total"],
        None,
    )
    num_years = max(observed) - min(observed) + 1
    expected = (
        observed[max(observed)] - observed[min(observed)],
        num_years,
        num_years - len(observed),
    )
    assert_rows(
        changes_df.agg(F.sum("total_chg"), F.count("*"), F.count_if("is_filled")),
        [expected],
    )


def test_bucketed_rank_matches_window_rank(spark, without_broadcast):
    rng = Random(3)
    values = [
        rng.choice([0.0, -0.0, 1.0, rng.uniform(-3, 3), 1e6 + rng.randint(0, 9)])
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        [(rng.randint(1, 3), value) for value in values], "region int, change double"
    )
    window = Window.partitionBy("region")
    expected_df = df.select(
        "*",
        F.sum("change").over(window),
        F.rank().over(window.orderBy(F.desc("change"))),
    )
    assert_rows(with_total_and_rank(df, ["region"], "change"), expected_df.collect())


def test_all_keys_exceeding_average_partition_size_are_salted(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    df = make_keyed_df(session, 40_000, "if(id % 2 = 0, id % 400, id)", "a")
    hot_keys_df = HotKeys(df, ["key"]).with_pieces(df, ["key"]).filter("_pieces > 1")
    assert_rows(
        hot_keys_df.select("key").distinct(), [(key,) for key in range(0, 400, 2)]
    )


def test_is_broadcastable_trusts_only_file_based_size_estimates(spark, sample_dir):
    sheet_df = spark.read.parquet(f"{sample_dir}/housing_sheet.parquet")
    assert is_broadcastable(sheet_df.filter("row_id > 5").select("county").distinct())
    assert not is_broadcastable(sheet_df.select(F.explode("cells")))


def test_unpivot_then_pivot_round_trips(spark):
    rows = [(1, "5", None), (2, ".", "7")]
    cells_df = explode_cells(
        pack_cells(
            spark.createDataFrame(rows, ["row_id", "a.b", "c d"]), ["a.b", "c d"]
        )
    )
    columns = pivot_aggregates(
        "heading",
        ["a.b", "c d"],
        lambda is_heading: first_in_sheet("cell_text", is_heading),
    )
    assert_rows(cells_df.groupBy("row_id").agg(*columns), rows)


def test_upsert_is_order_independent_and_overwrites_same_version(spark):
    schema = "key int, version int, value int"
    batches = [[(1, 1, 10), (2, 1, 20)], [(1, 3, None)], [(1, 2, 12), (3, 2, 32)]]
    target_df = None
    for batch in Random(1).sample(batches * 2, 6):
        target_df = upsert(
            target_df, spark.createDataFrame(batch, schema), ["key"], "version"
        )
    corrected_df = upsert(
        target_df, spark.createDataFrame([(2, 1, 19)], schema), ["key"], "version"
    )
    assert_rows(corrected_df, [(1, 3, None), (2, 1, 19), (3, 2, 32)])

"""Approximate top-k values of a column, computed in one pass without shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps the error of each count below 0.05 percent of the row count.
MIN_COUNTERS = 4096
# For the top k values, keeps the error of each count below row_count / (3 * k).
COUNTERS_PER_VALUE = 8
# The maximum that Spark's sketch supports.
MAX_COUNTERS = 1_000_000
# Each scan task produces a sketch. They are merged in two stages, so that no task receives all of them.
MERGE_BUCKETS = 512


def find_frequent_values(
    df: DataFrame, value_col: str, how_many: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact ``row_count`` and a ``frequent`` array of up to ``how_many`` (item, count) structs."""
    counters = F.lit(
        min(max(MIN_COUNTERS, COUNTERS_PER_VALUE * how_many), MAX_COUNTERS)
    )
    buckets = df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *by, "_lane"
    )
    sketches = buckets.agg(
        F.count("*").alias("row_count"),
        F.call_function("approx_top_k_accumulate", F.col(value_col), counters).alias(
            "sketch"
        ),
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), counters)
    # Group by a constant so that empty input, which has no sketch to read, returns no rows.
    return (
        sketches.groupBy(*by, F.lit(True).alias("_all"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.call_function(
                "approx_top_k_estimate", merged_sketch, F.lit(how_many)
            ).alias("frequent"),
        )
        .drop("_all")
    )

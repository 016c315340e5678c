"""Aggregation by high-cardinality keys, with a task size that doesn't grow with the input.

A plain ``groupBy`` builds a hash table of all keys in each scan task, then shuffles them to a fixed
number of tasks. With one key per fact, or per parcel and year, tasks in both stages hold a fixed
fraction of the table. This module counts the rows and repartitions them accordingly before grouping.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.operators import exact
from hearthstat.operators.sizes import tasks_per_stage

ROWS_PER_TASK_SETTING = "spark.hearthstat.rowsPerTask"
ROWS_PER_TASK = 300_000
# Number of hash buckets used to detect skew. A hot key shows up as a bucket count far above the mean.
KEY_BINS = 1024

Reducer = Callable[[DataFrame, list[str]], DataFrame]


def get_required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows: 1 if they fit, otherwise at least one per core."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    if rows_per_task < 1:
        raise ValueError(f"{ROWS_PER_TASK_SETTING} must be at least 1")
    min_tasks = math.ceil(row_count / rows_per_task)
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


@dataclass(frozen=True)
class Dealing:
    """A partitioning plan: the number of ``tasks``, and whether any key exceeds one task's share of the rows."""

    tasks: int
    has_hot_key: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str] = ()) -> "Dealing":
        """Build a plan from the row count and key skew of ``df``, in one pass that shuffles only counts."""
        spark = df.sparkSession
        bucket_cols = [F.pmod(F.xxhash64(*keys), F.lit(KEY_BINS))] if keys else []
        counts = [row["count"] for row in df.groupBy(*bucket_cols).count().collect()]
        row_count = sum(counts)
        tasks = get_required_task_count(spark, row_count)
        excess_rows = max(counts) - row_count / KEY_BINS if keys and tasks > 1 else 0
        return cls(tasks, excess_rows > row_count / max(tasks, tasks_per_stage(spark)))

    def __or__(self, other: "Dealing") -> "Dealing":
        """Return a plan that suits both tables, so that they can be co-partitioned."""
        return Dealing(
            max(self.tasks, other.tasks), self.has_hot_key or other.has_hot_key
        )

    def by(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``df`` by ``keys``. If all rows fit in one task, Spark chooses the partition count."""
        return (
            df.repartition(self.tasks, *keys)
            if self.tasks > 1
            else df.repartition(*keys)
        )

    def reduce(
        self,
        df: DataFrame,
        keys: Sequence[str],
        reducer: Reducer,
        final_reducer: Reducer | None = None,
    ) -> DataFrame:
        """Repartition ``df`` by ``keys`` and apply ``reducer``, which must group by at least the columns it is given.

        If there is a hot key, rows are first pre-aggregated by key and input partition. The partial
        results are then merged with ``final_reducer``, which defaults to ``reducer``.
        """
        if self.has_hot_key:
            salted_keys = [*keys, "_lane"]
            df = reducer(
                self.by(df.withColumn("_lane", F.spark_partition_id()), *salted_keys),
                salted_keys,
            ).drop("_lane")
            reducer = final_reducer or reducer
        return reducer(self.by(df, *keys), list(keys))

    def partial_sums(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str],
        counts: Sequence[str] = (),
    ) -> DataFrame:
        """Repartition by ``keys`` and `exact.merge` the ``measures`` and ``counts``, grouping by all other columns."""
        extra_keys = [
            name for name in df.columns if name not in (*keys, *measures, *counts)
        ]

        def merge_partials(partials: DataFrame, partition_keys: list[str]) -> DataFrame:
            return exact.merge(partials, [*partition_keys, *extra_keys], counts)

        return self.reduce(
            df,
            keys,
            lambda input_df, cols: merge_partials(
                exact.split(input_df, measures), cols
            ),
            merge_partials,
        )

    def counted(self, df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
        """Return the distinct rows, partitioned by ``keys``, with their occurrence counts in ``count_col``."""
        return self.reduce(
            df,
            keys,
            lambda input_df, _: input_df.groupBy(input_df.columns).agg(
                F.count("*").alias(count_col)
            ),
            lambda partials, _: partials.groupBy(df.columns).agg(
                F.sum(count_col).alias(count_col)
            ),
        )

    def distinct(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Deduplicate ``df``, partitioning by ``keys`` or, by default, all columns."""
        return self.reduce(
            df, keys or df.columns, lambda input_df, _: input_df.distinct()
        )

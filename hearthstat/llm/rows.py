"""Keys and ordering for rows whose ids may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthstat.sources.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def null_to_empty(column: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(column, F.lit(""))


def document_key(*tie_breakers: str) -> Column:
    """Build a compact, non-null key that is equal only for rows with the same doc_id, text and ``tie_breakers``.

    Keys sort by doc_id, nulls last. The fields are nullable to match the schema after materialization;
    otherwise a join with materialized keys would add a cast and reshuffle rows already partitioned by the key.
    """
    is_null_id = F.when(F.isnull("doc_id"), True)
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct(
        is_null_id.alias("no_id"), "doc_id", text_hash.alias("text_hash"), *tie_breakers
    )


def with_document_keys(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def sort_and_index_partitions(
    df: DataFrame, order: Sequence[Column | str], purpose: str
) -> DataFrame:
    """Globally sort and materialize ``df`` with a zero-based partition id (``part``) and index within it (``place``).

    Ties are broken by input partition id, so large groups of equal keys can span several
    partitions, and task retries route them deterministically.
    """
    keys = [*order, "origin"]
    sorted_df = (
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    index_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    return materialize(sorted_df.withColumns(index_cols).drop("origin"), purpose)


def exclusive_running_sum(column: Column | str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )

"""Exact deduplication that handles skew from heavily duplicated texts.

A Misra-Gries summary identifies candidate heavy-hitter digests, and an exact count verifies them
and selects their canonical records. That small result is broadcast, so duplicates of a frequent
text are resolved map-side and only the remaining rows are shuffled. A remaining group may still
hold 1 / ``counters`` of all rows, so its canonical record is selected in stages and no single task
has to collect the group. All steps are native Spark operations.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The canonical record has the most code points, then the smallest doc_id, with null ids last.
If rows still tie, as identical rows do, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.rows import null_to_empty
from hearthstat.operators.joins import balanced_left_join
from hearthstat.sources.workspace import materialize

WHITE_SPACE = " \t\n\v\f\r"
# Maximum number of counters supported by Spark's freqItems.
MAX_COUNTERS = 10_000


def normalized_text_digest(text: Column | str = "text") -> Column:
    """Return the hex SHA-256 digest of a text with its ASCII whitespace removed."""
    normalized = null_to_empty(text)
    for character in WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character))
    return F.sha2(normalized, 256)


def _build_precedence_key(*tie_breakers: Column) -> Column:
    negated_length = -F.length(null_to_empty("text"))
    return F.struct(
        negated_length.alias("shortness"),
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        *tie_breakers,
    )


def _select_canonical_records(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(
        F.min("precedence").alias("winner"), F.count("*").alias("group_size")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the ``winner`` and ``group_size`` of each duplicated digest found in over 1 / ``counters`` of the rows.

    ``digests`` (text_sha256, precedence) is scanned several times. The result has fewer than ``counters`` rows.
    """
    if not 2 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 2 to {MAX_COUNTERS}")
    # freqItems merges one Misra-Gries summary per task. It can return false positives but no false negatives.
    # Coalesce to one task per core so the number of summaries to merge doesn't grow with the input.
    num_cores = digests.sparkSession.sparkContext.defaultParallelism
    summary = digests.coalesce(num_cores).freqItems(
        ["text_sha256"], support=1 / counters
    )
    candidates = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    candidate_groups = _select_canonical_records(
        digests.join(F.broadcast(candidates), "text_sha256")
    )
    return materialize(
        candidate_groups.filter(
            F.col("group_size") > max(digests.count() // counters, 1)
        ),
        "frequent-texts",
    )


def find_exact_duplicates(docs: DataFrame, counters: int = 4096) -> DataFrame:
    """Return the deduplication result for every row of ``docs`` (doc_id, text).

    The output columns are doc_id, keep_id, group_size, kept and text_sha256. Texts are read once
    and never shuffled. Other columns are ignored, and empty input produces empty output.
    """
    precedence = _build_precedence_key(F.monotonically_increasing_id().alias("row"))
    digests = materialize(
        docs.select(
            normalized_text_digest().alias("text_sha256"),
            precedence.alias("precedence"),
        ),
        "digests",
    )
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, counters)), "text_sha256", "left"
    )

    heavy_hitter_results = joined.filter("winner IS NOT NULL")
    remaining = joined.filter("winner IS NULL").select(digests.columns)
    duplicate_groups = materialize(
        _select_canonical_records(remaining).filter("group_size > 1"), "repeated-texts"
    )
    remaining_results = balanced_left_join(
        remaining, duplicate_groups, ["text_sha256"]
    ).withColumns(
        {
            "winner": F.coalesce("winner", "precedence"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )
    return heavy_hitter_results.unionByName(remaining_results).select(
        "precedence.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("precedence.row") == F.col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = 4096) -> DataFrame:
    """Deduplicate ``docs`` (doc_id, text and any other columns), returning the canonical records unchanged."""
    digest_columns = [
        normalized_text_digest().alias("text_sha256"),
        _build_precedence_key().alias("precedence"),
    ]
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select(*digest_columns), "digests"), counters
    )
    joined = docs.select(*digest_columns, F.struct("*").alias("row")).join(
        F.broadcast(heavy_hitters), "text_sha256", "left"
    )
    candidates = joined.filter(
        F.col("winner").isNull() | (F.col("precedence") == F.col("winner"))
    )
    rank = F.row_number().over(Window.partitionBy("text_sha256").orderBy("precedence"))
    return (
        candidates.select("row", rank.alias("rank")).filter("rank = 1").select("row.*")
    )

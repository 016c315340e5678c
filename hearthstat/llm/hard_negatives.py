"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Rows and anchors are partitioned into blocks of bounded size, and each pair of row block and anchor
block is searched with a `VerticalBlock` scan. Each scan returns only the top k rows per score
window, and the partial results are merged. The first pass finds the positives, whose scores define
the windows for the second. Nothing is broadcast or collected, and the result is identical to a
brute-force search.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hearthstat.llm.vectors import as_matrix, is_finite
from hearthstat.llm.vertical_scan import ScoreWindow, VerticalBlock
from hearthstat.operators.sizes import shuffle_partitions
from hearthstat.sources.workspace import materialize, ship_package

# Approximate number of vector components per block.
BLOCK_VALUES = 1 << 20
_UNBOUNDED_SCORE_WINDOW = (-(2**63), 2**63 - 1)
_HIT_TYPE = pa.struct(
    dict.fromkeys(
        ["anchor_id", "positive_id", "positive_score", "vec_id", "score"], pa.int64()
    )
)

# An anchor's score windows, keyed by the (id, score) of the corresponding positive.
ScoreWindows = dict[tuple[int | None, int | None], ScoreWindow]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine training triplets from ``embeddings`` (vec_id, embedding, label) for rows matching ``is_anchor``.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its exact inner
    product with the anchor. Rows are ranked by descending score, then ascending vec_id. An anchor's
    positives are the top ``positives`` other rows with the same label. Each positive is paired with
    the top ``negatives`` rows of other labels that score within ``percent_range`` of its own score,
    inclusive; rows above that range are likely to be mislabelled positives. The output columns are
    anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Rows
    are deduplicated by id, keeping the smallest by label and vector. Pairs with different vector
    lengths or a score that overflows 64 bits are skipped; empty vectors score 0. A positive scoring
    below 0 has an empty score window. Other columns are ignored, and empty input produces empty output.
    """
    if min(positives, negatives, scale) < 1:
        raise ValueError("positives, negatives and scale must be at least 1")
    ship_package(embeddings.sparkSession)
    search = _BlockSearch(
        materialize(_prepare_embeddings(embeddings, is_anchor, scale), "vectors"),
        scale,
        block_values,
    )
    min_percent, max_percent = percent_range

    def get_negative_windows(anchor: dict) -> ScoreWindows:
        positive_scores = (
            (positive["vec_id"], positive["score"]) for positive in anchor["positives"]
        )
        return {
            (vec_id, score): (
                -(-min_percent * score // 100),
                max_percent * score // 100,
            )
            for vec_id, score in positive_scores
        }

    top_positives = search.best(
        search.anchors,
        lambda _: {(None, None): _UNBOUNDED_SCORE_WINDOW},
        positives,
        same_label=True,
    )
    positives_by_anchor = top_positives.groupBy("anchor_id").agg(
        F.collect_list(F.struct("vec_id", "score"))
    )
    with_positives = search.anchors.hint("merge").join(
        positives_by_anchor.toDF("vec_id", "positives"), "vec_id"
    )
    return search.best(
        with_positives, get_negative_windows, negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.struct(
            "label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor")
        ).alias("row"),
        F.transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"),
    )
    valid_rows = rows.filter(
        F.isnotnull("vec_id") & F.isnotnull("row.label") & is_finite("scaled")
    )
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


class _BlockSearch:
    """A top-k search over materialized ``rows`` that compares every row block with every anchor block.

    Blocks are hash-partitioned by id, so frequent labels or vectors do not cause skew.
    """

    def __init__(self, rows: DataFrame, scale: int, block_values: int):
        self._rows, self._scale = rows, scale
        self.anchors = rows.filter("is_anchor")
        row_size = F.size("embedding") + 1
        totals = rows.agg(
            F.sum(row_size), F.sum(F.when(F.col("is_anchor"), row_size))
        ).first()
        self._blocks = dict(
            zip(
                ("row_block", "anchor_block"),
                ((total or 0) // block_values + 1 for total in totals),
            )
        )

    def best(
        self,
        anchors: DataFrame,
        get_windows: Callable[[dict], ScoreWindows],
        k: int,
        *,
        same_label: bool,
    ) -> DataFrame:
        """Return the top ``k`` rows per anchor and score window, with their ``rank``."""
        scale = self._scale

        def scan_block_pair(rows: pa.Table, block_anchors: pa.Table) -> pa.Table:
            hits = _scan_block(
                rows.sort_by("vec_id"), block_anchors, get_windows, k, same_label, scale
            )
            return pa.Table.from_struct_array(pa.array(hits, _HIT_TYPE))

        grouped_rows = self._dealt(self._rows, "row_block", "anchor_block")
        hits = grouped_rows.cogroup(
            self._dealt(anchors, "anchor_block", "row_block")
        ).applyInArrow(
            scan_block_pair, ", ".join(f"{name} long" for name in _HIT_TYPE.names)
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "positive_id").orderBy(
                F.desc("score"), "vec_id"
            )
        )
        return hits.withColumn("rank", rank).filter(F.col("rank") <= k)

    def _dealt(
        self, df: DataFrame, hashed_block_col: str, exploded_block_col: str
    ) -> GroupedData:
        key_columns = {
            "length": F.size("embedding"),
            hashed_block_col: F.pmod(
                F.xxhash64("vec_id"), F.lit(self._blocks[hashed_block_col])
            ).cast("int"),
            exploded_block_col: F.explode(
                F.sequence(F.lit(0), F.lit(self._blocks[exploded_block_col] - 1))
            ),
        }
        keys = ["length", "row_block", "anchor_block"]
        # Block pairs are CPU-heavy for their size, so set the partition count to prevent AQE coalescing.
        num_partitions = shuffle_partitions(df.sparkSession)
        # Both sides of the cogroup come from the same table, so re-alias the columns with toDF to disambiguate them.
        return (
            df.toDF(*df.columns)
            .withColumns(key_columns)
            .repartition(num_partitions, *keys)
            .groupBy(*keys)
        )


def _scan_block(
    rows: pa.Table,
    anchors: pa.Table,
    get_windows: Callable[[dict], ScoreWindows],
    k: int,
    same_label: bool,
    scale: int,
) -> list[tuple]:
    if not (len(rows) and len(anchors)):
        return []
    block = VerticalBlock(
        *(
            np.floor(as_matrix(table["embedding"]).astype(float) * scale)
            for table in (rows, anchors)
        )
    )
    unique_labels = rows["label"].unique()
    labels, anchor_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (rows, anchors)
    )
    ids, hits = rows["vec_id"].to_numpy(), []
    for anchor_idx, anchor in enumerate(
        anchors.drop_columns(["embedding", "label"]).to_pylist()
    ):
        is_eligible = ((labels == anchor_labels[anchor_idx]) == same_label) & (
            ids != anchor["vec_id"]
        )
        windows = get_windows(anchor)
        for positive, top_hits in zip(
            windows, block.best(anchor_idx, is_eligible, list(windows.values()), k)
        ):
            hits += [
                (anchor["vec_id"], *positive, ids[row], score)
                for row, score in top_hits
            ]
    return hits

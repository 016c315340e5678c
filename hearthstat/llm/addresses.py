"""Attach annotations to stored rows by file position to avoid shuffling wide rows.

Annotations are computed on narrow keys and bucketed by ``run``, a contiguous range of rows in a file.
Each task that later scans the rows loads only the annotations for its own runs from shared storage.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.sources.filesystem import Folder
from hearthstat.sources.task_files import list_parquet_parts, read_parquet_part
from hearthstat.sources.workspace import materialize, scratch_folder, ship_package

ROWS_PER_RUN = 1 << 14
NOTES_PER_FOLDER = 1 << 16
_ANNOTATION_SCHEMA = pa.schema(dict.fromkeys(["run", "row_no", "note"], pa.int64()))


def with_row_addresses(rows: DataFrame) -> DataFrame:
    """Return each row as a unique ``address`` and a ``row`` struct. Materialize the input unless it is a plain Parquet scan."""
    row_struct = F.struct("*").alias("row")
    if not _is_plain_parquet_scan(rows):
        rows = materialize(rows.select(row_struct), "addressed-rows")
        row_struct = F.col("row")
    metadata = rows.metadataColumn("_metadata")
    run_id = F.xxhash64(
        metadata["file_path"], F.floor(metadata["row_index"] / ROWS_PER_RUN)
    )
    return rows.select(
        F.struct(run_id.alias("run"), metadata["row_index"].alias("row_no")).alias(
            "address"
        ),
        row_struct,
    )


def build_annotation_lookup(annotations: DataFrame, count: int) -> Column:
    """Write about ``count`` (address, note) rows and return a column that looks them up by address.

    For each row from `with_row_addresses`, the column yields its integer annotation, or null if it has none.
    """
    spark = annotations.sparkSession
    num_buckets = count // NOTES_PER_FOLDER + 1
    ship_package(spark)
    path = scratch_folder(spark, "notes")
    bucketed_df = annotations.select(
        "address.*",
        F.col("note").cast("long"),
        F.pmod("address.run", F.lit(num_buckets)).alias("folder"),
    )
    # Add a placeholder row to every bucket, so a directory that a task cannot see is an error, not an empty bucket.
    placeholder_df = spark.range(num_buckets, numPartitions=1).toDF("folder")
    padded_df = bucketed_df.unionByName(placeholder_df, allowMissingColumns=True)
    padded_df.hint("rebalance", "folder").write.partitionBy("folder").parquet(path)
    root = Folder(spark, path).address()

    @F.arrow_udf("long")
    def lookup_annotation(run_ids: pa.Array, row_numbers: pa.Array) -> pa.Array:
        values = np.zeros(len(run_ids), np.int64)
        null_mask = np.ones(len(run_ids), bool)
        for run_id in run_ids.unique().to_pylist():
            batch_indices = np.flatnonzero(run_ids.to_numpy() == run_id)
            run_annotations = _read_annotations(
                f"{root}/folder={run_id % num_buckets}"
            ).filter(pc.field("run") == run_id)
            matched = run_annotations["note"].take(
                pc.index_in(row_numbers.take(batch_indices), run_annotations["row_no"])
            )
            values[batch_indices], null_mask[batch_indices] = (
                matched.fill_null(0),
                matched.is_null(),
            )
        return pa.array(values, mask=null_mask)

    return lookup_annotation(F.col("address.run"), F.col("address.row_no"))


@lru_cache(maxsize=2)
def _read_annotations(folder: str) -> pa.Table:
    return pa.concat_tables(
        [
            _ANNOTATION_SCHEMA.empty_table(),
            *(
                read_parquet_part(part).cast(_ANNOTATION_SCHEMA)
                for part in list_parquet_parts(folder)
            ),
        ]
    )


def _is_plain_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a direct scan of a single Parquet path. Any further transformation could duplicate rows."""
    plan = rows._jdf.queryExecution().analyzed()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return is_scan and plan.relation().location().rootPaths().size() == 1

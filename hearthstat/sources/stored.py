"""Plain Parquet tables that jobs can update without exposing duplicated or partially written rows.

Overwriting Parquet in place deletes the old rows before the new ones are durable, and cannot read
the table that it replaces. Rows are therefore written to a staging directory first. A small commit
file then records the renames that swap the old directories for the new ones::

    reports/totals/year=2010/part-....parquet     the table, for any Parquet reader
    reports/_history/totals/commit/00000003.json
    reports/_history/totals/write-5f0c.../        staged files before the swap, superseded files after it

If a run is interrupted between renames, the next access to the table completes them. This module
never deletes files. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.operators.dealing import get_required_task_count
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.workspace import new_folder

log = logging.getLogger(__name__)

# Write amplification limit: pending rows are merged once that rewrites at most this many stored rows per pending row.
REWRITES_PER_ROW = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A table at ``path``. Partitions are overwritten by the first ``partition_by`` column, a nullable integer.

    Each write takes keyword ``progress`` values, such as the last batch merged. They are committed
    together with the rows, so a restarted job knows exactly what the table already contains.

    A task sorts all the rows that it writes into partitions. Spark sizes those tasks by compressed
    bytes, which can be millions of rows. Set ``tasks`` above 1 to distribute the rows evenly across that many tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._parent = Folder(spark, f"{path}/..")
        self._name = path.rstrip("/").rpartition("/")[2]
        self._history = f"_history/{self._name}"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parent.names(f"{self._history}/commit"))

    def progress(self) -> dict:
        """Return the progress values committed so far."""
        return self._latest()["progress"]

    def read(self) -> DataFrame:
        """Read the committed rows. The result can feed the table's next write, but must be re-read afterwards."""
        if not (stored_schema := self._latest()["schema"]):
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        schema = StructType.fromJson(stored_schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def read_if_exists(self) -> DataFrame | None:
        """Read the committed rows, or return None if nothing has been committed."""
        return self.read() if self.exists() else None

    def replace(self, rows: DataFrame, **progress) -> "StoredTable":
        """Overwrite the whole table with ``rows``."""
        return self._commit(self._stage(rows, progress))

    def append(self, rows: DataFrame, **progress) -> "StoredTable":
        """Append ``rows`` to an unpartitioned table. Use ``replace(read())`` to compact it after many appends."""
        if self.partition_by:
            raise ValueError("partitions are replaced, not appended to")
        return self._commit(self._stage(rows, progress, emptied=[]))

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_values: Iterable[int | None] = (),
        *,
        tasks: int = 1,
        **progress,
    ) -> "StoredTable":
        """Overwrite the partitions in ``partition_values`` and any present in ``rows``, leaving the rest untouched."""
        return self._commit(
            self._stage(rows, progress, emptied=partition_values, tasks=tasks)
        )

    def unused_folders(self) -> list[str]:
        """List directories of superseded or partially written files, which a retention job may delete between runs."""
        in_use = ("commit", self._latest()["write"])
        return [
            f"{self._parent}/{self._history}/{n}"
            for n in self._parent.names(self._history)
            if n not in in_use
        ]

    def _gathered(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Repartition by the partition columns. Otherwise every task would write a small file into each partition."""
        if tasks > 1:
            return rows.repartitionByRange(
                tasks, *self.partition_by, F.xxhash64(*rows.columns)
            )
        return rows.hint("rebalance", *self.partition_by)

    def _stage(
        self,
        rows: DataFrame,
        progress: dict,
        emptied: Iterable[int | None] | None = None,
        tasks: int = 1,
    ) -> dict:
        """Stage ``rows`` and return the commit metadata. If ``emptied`` is None, the commit swaps the whole table."""
        latest = self._latest()
        write_id = f"write-{uuid.uuid4().hex}"
        if not latest["version"] and self._parent.names(self._name):
            raise FileExistsError(
                f"{self.path} holds files that are not those of a stored table"
            )
        if (
            self.partition_by
            and emptied is not None
            and any("=" not in entry for entry in self._parent.names(self._name))
        ):
            raise ValueError(
                f"{self.path} is not divided by {self.partition_by[0]}; use another output folder"
            )
        staging_dir, archive_dir = (
            f"{self._history}/{write_id}/{subdir}" for subdir in ("new", "old")
        )
        output_df = self._gathered(rows, tasks) if self.partition_by else rows
        output_df.write.partitionBy(*self.partition_by).parquet(
            f"{self._parent}/{staging_dir}"
        )

        if emptied is None or not latest["version"]:
            moves = [(self._name, archive_dir)] * (self._name in self._parent) + [
                (staging_dir, self._name)
            ]
        else:
            staged_names = set(self._parent.names(staging_dir))
            moves = []
            partition_values = (
                _NULL_PARTITION if value is None else value for value in emptied
            )
            for name in sorted(
                staged_names.union(
                    f"{self.partition_by[0]}={value}" for value in partition_values
                )
            ):
                if (live_path := f"{self._name}/{name}") in self._parent:
                    moves.append((live_path, f"{archive_dir}/{name}"))
                if name in staged_names:
                    moves.append((f"{staging_dir}/{name}", live_path))
        if latest["version"]:
            moves.append((self._file_of(latest), f"{archive_dir}.json"))
        return {
            "version": latest["version"] + 1,
            "schema": rows.schema.jsonValue(),
            "write": write_id,
            "moves": moves,
            "progress": latest["progress"] | progress,
        }

    def _commit(self, commit: dict) -> "StoredTable":
        self._parent.publish(self._file_of(commit), json.dumps(commit).encode())
        self._finish(commit)
        return self

    def _finish(self, commit: dict) -> None:
        last_source, _ = commit["moves"][-1]
        if last_source in self._parent:
            for source, target in commit["moves"]:
                self._parent.move(source, target)

    def _latest(self) -> dict:
        commit_files = self._parent.names(f"{self._history}/commit")
        if not commit_files:
            return {"version": 0, "schema": None, "write": None, "progress": {}}
        commit = json.loads(
            self._parent.read_text(f"{self._history}/commit/{commit_files[-1]}")
        )
        self._finish(commit)
        return commit

    def _file_of(self, commit: dict) -> str:
        return f"{self._history}/commit/{commit['version']:08d}.json"

    @staticmethod
    def replace_together(
        dfs_by_table: dict["StoredTable", DataFrame],
        partition_values: Sequence[int] | None = None,
        tasks: int = 1,
    ) -> None:
        """Overwrite several tables in one directory, or their given partitions, in an all-or-nothing commit."""
        staged = [
            (table, table._stage(df, {}, partition_values, tasks))
            for table, df in dfs_by_table.items()
        ]
        (first_table, first_commit), *remaining = staged
        for table, commit in remaining:
            # The first table's commit starts by moving this commit file into place.
            pending_path = f"{table._history}/{commit['write']}/commit.json"
            table._parent.publish(pending_path, json.dumps(commit).encode())
            first_commit["moves"].insert(0, (pending_path, table._file_of(commit)))
        first_table._commit(first_commit)
        for table, commit in remaining:
            table._finish(commit)


class BucketedTable(StoredTable):
    """A table bucketed by an integer ``key``, so that a merge reads and rewrites only the affected buckets.

    Ranges of ``keys_per_run`` consecutive keys are assigned round-robin to the ``buckets``, so a batch
    of nearby keys touches few buckets. Both settings are fixed when the table is first written.
    Scattered keys would touch every bucket, so `add` buffers those rows in negative-numbered pending buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        keys_per_run: int,
        buckets: int = 4096,
    ):
        super().__init__(spark, path, ["bucket"])
        self._key = key
        self._dealing = self.progress().get("dealing", [keys_per_run, buckets])

    def _bucket(self) -> Column:
        keys_per_run, num_buckets = self._dealing
        return F.zeroifnull(
            F.pmod(F.floor(F.col(self._key) / keys_per_run), num_buckets)
        ).cast("int")

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the committed rows of the given buckets, or of all buckets by default."""
        return (
            super().read() if buckets is None else self._read_with_waiting(buckets)
        ).drop("bucket")

    def _read_with_waiting(self, buckets: Sequence[int]) -> DataFrame:
        partition_filter = F.col("bucket").isin(buckets) | (F.col("bucket") < 0)
        return super().read().filter(partition_filter & self._bucket().isin(buckets))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``rows`` map to."""
        return rows.agg(F.collect_set(self._bucket())).first()[0]

    def replace_buckets(
        self,
        rows: DataFrame,
        buckets: Sequence[int] = (),
        *,
        tasks: int = 1,
        **progress,
    ) -> "BucketedTable":
        """Overwrite the given buckets and any others that the keys in ``rows`` map to."""
        bucketed_df = rows.withColumn("bucket", self._bucket())
        self.replace_partitions(
            bucketed_df, buckets, tasks=tasks, dealing=self._dealing, **progress
        )
        return self

    def add(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        *,
        tasks: int = 1,
        **progress,
    ) -> None:
        """Add rows with bounded amortized write amplification. ``merge_fn`` reduces the rows of rewritten buckets."""
        pending_buckets = range(-self.progress().get("waiting", 0), 0)
        if self.exists():
            stored_df = super().read()
            pending_df = rows.unionByName(stored_df.filter("bucket < 0").drop("bucket"))
            existing_df = stored_df.filter(
                F.col("bucket").isin(self.buckets_of(pending_df))
            ).drop("bucket")
            existing_count = existing_df.count()
            pending_count = pending_df.count()
            if existing_count > REWRITES_PER_ROW * pending_count:
                num_pending_buckets = len(pending_buckets) + 1
                deferred_df = rows.withColumn("bucket", F.lit(-num_pending_buckets))
                self.replace_partitions(
                    deferred_df, tasks=tasks, waiting=num_pending_buckets, **progress
                )
                return
            rows = merge_fn(pending_df.unionByName(existing_df))
            tasks = get_required_task_count(self.spark, existing_count + pending_count)
        self.replace_buckets(rows, pending_buckets, tasks=tasks, waiting=0, **progress)

    def remove(self, deletes_df: DataFrame) -> None:
        """Delete rows that match ``deletes_df`` on all of its columns, rewriting only the buckets with matches."""
        matched_df = self._read_with_waiting(self.buckets_of(deletes_df)).join(
            deletes_df, deletes_df.columns, "left_semi"
        )
        if affected_buckets := matched_df.agg(F.collect_set("bucket")).first()[0]:
            df = super().read().filter(F.col("bucket").isin(affected_buckets))
            self.replace_partitions(
                df.join(deletes_df, deletes_df.columns, "left_anti").select(df.columns),
                affected_buckets,
            )


class OutputFolder:
    """Where one job keeps its tables: ``path``, or a fresh folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None, job_name: str):
        self.spark = spark
        self.path = path or new_folder(spark, job_name)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Return a handle to the table ``name`` in this directory. The table need not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", partition_by)

    def bucketed_table(self, name: str, key: str, keys_per_run: int) -> BucketedTable:
        """Return a handle to the bucketed table ``name`` in this directory. The table need not exist yet."""
        return BucketedTable(self.spark, f"{self.path}/{name}", key, keys_per_run)

    def set_aside(self, name: str, rows: DataFrame) -> None:
        """Quarantine ``rows`` for review by overwriting the table ``name``, and log a warning if there are any."""
        table = self.table(name).replace(rows)
        if count := table.read().count():
            log.warning("%s: %d rows set aside in %s", name, count, table.path)

"""Working folders on shared storage, and helpers for materializing intermediate results in them."""

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

_CONTEXTS_WITH_PACKAGE = WeakSet()
_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without one. It gets a folder that lasts until Python exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hearthstat-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/hearthstat/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, separate from results, and register it with the innermost `scratch_scope`."""
    folder = new_folder(spark, f"scratch/{prefix}")
    if (scope_folders := _SCRATCH_FOLDERS.get(None)) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within this scope.

    DataFrames built inside the scope are invalid afterwards, so write their results before it exits.
    """
    scope_folders = []
    token = _SCRATCH_FOLDERS.set(scope_folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scope_folders):
            path.getFileSystem(hadoop_conf).delete(path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Parquet also allows column pruning
    and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, prefix))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate data it created."""
    folder = scratch_folder(spark, prefix)
    with scratch_scope(spark):
        return _write_and_reload(build(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's sources once per SparkContext, so that executors don't need it installed."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    # Spark serves files in this folder to all executors, including ones added later, for the application's lifetime.
    path = f"{SparkFiles.getRootDirectory()}/hearthstat-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(path, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("hearthstat"), "hearthstat"
        ):
            archive.writestr(name, source)
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()

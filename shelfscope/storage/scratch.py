"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfscope.storage import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 * 2**20}

_tables_in_scope: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "tables_in_scope"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the checkpoint directory."""
    return filesystem.join(
        get_checkpoint_dir(spark), "shelfscope", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage, preserving its partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, rows_per_file: int = 0, rows_per_page: int = 20_000
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, kept until the application ends, and read it back.

    Unlike a checkpoint, the table has accurate size statistics. In a join Spark
    broadcasts it if it is under the session's broadcast threshold. Otherwise both
    sides are shuffled, which lets adaptive query execution split a skewed
    key. Small pages let a selective filter skip more of a table with wide rows.
    """
    return _write_scratch_table(
        df,
        {
            "maxRecordsPerFile": rows_per_file,
            "parquet.page.row.count.limit": rows_per_page,
        },
    )


def materialize_text(df: DataFrame) -> DataFrame:
    """Materialize large text with small row groups, since a task buffers a whole row group to read or write it."""
    return _write_scratch_table(df, _SMALL_ROW_GROUP_OPTIONS)


def _write_scratch_table(df: DataFrame, write_options: dict[str, int]) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "scratch")
    _tables_in_scope.get([]).append((df.sparkSession, path))
    return _write_and_reload(df, path, write_options)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits. They must not be read afterwards."""
    tables = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for spark, path in tables:
            filesystem.remove(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block when it finishes, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class ScratchTableManager:
    """Tracks the scratch tables of an iterative job, which would otherwise accumulate until the application ends."""

    def __init__(self):
        self._tables: list[tuple[SparkSession, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and track the table for cleanup."""
        path = new_scratch_path(df.sparkSession, "scratch")
        self._tables.append((df.sparkSession, path))
        return _write_and_reload(df, path, {})

    def store_in_waves(
        self,
        df: DataFrame,
        key: str,
        num_buckets: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Materialize ``transform(df)`` one hash bucket at a time, so only one bucket's shuffle files are on disk.

        ``df`` should be a stored table, and ``transform`` must process each key independently.
        """
        bucket = pmod(xxhash64(key, lit("wave")), num_buckets)
        with short_lived_shuffles(df.sparkSession):
            bucket_dfs = [
                self.store(transform(df.filter(bucket == bucket_id)))
                for bucket_id in range(num_buckets)
            ]
        return reduce(DataFrame.unionByName, bucket_dfs)

    def free_all(self) -> None:
        """Delete all tracked tables. They must not be read afterwards."""
        while self._tables:
            filesystem.remove(*self._tables.pop())

    def free_all_but_last(self) -> None:
        """Delete all tracked tables except the latest. Deleted tables must not be read afterwards."""
        for spark, path in self._tables[:-1]:
            filesystem.remove(spark, path)
        del self._tables[:-1]


def _write_and_reload(
    df: DataFrame, path: str, write_options: dict[str, int]
) -> DataFrame:
    df.write.options(**write_options).parquet(path)
    filesystem.delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

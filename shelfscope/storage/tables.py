"""Incrementally written tables that commit each named batch exactly once."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfscope.storage.commits import Commit, CommitFolder
from shelfscope.storage.pruning import SHORT_PAGES, filter_by_keys
from shelfscope.storage.sinks import KEEP_NULLS_OPTIONS

COMPACT_AFTER = 8
# A running job deletes data written by its own earlier batches once it has been superseded for this many batches.
GRACE_BATCHES = 8

# Label suffix of a compacted commit, which also contains all earlier batches, or those from a given number on.
_SNAPSHOT_SUFFIX_PATTERN = re.compile(r"\.snapshot(?P<first>\d*)\Z")


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class _BatchTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )

    def _write(
        self,
        rows: DataFrame,
        label: str | None,
        replaces: bool = False,
        **options: object,
    ) -> Commit:
        writer = rows.write.format(self._format).options(
            **KEEP_NULLS_OPTIONS, **options
        )
        return self._folder.commit(writer.save, label, replaces)

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_empty_table(self._spark, self._schema)
        return (
            self._spark.read.format(self._format)
            .schema(self._schema)
            .load([commit.path for commit in commits])
        )


class AppendTable(_BatchTable):
    """An append-only table that reads as the union of its batches."""

    def append(self, rows: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Append the rows, unless ``batch_name`` is already committed, and return the committed batch."""
        return self._load([self._write(self._conformed(rows), batch_name)])

    def batches(self) -> list[str | None]:
        """Return the names of the committed batches, oldest first."""
        return [commit.label for commit in self._folder.commits()]

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_name`` is given."""
        return self._load(
            [
                commit
                for commit in self._folder.commits()
                if batch_name in (None, commit.label)
            ]
        )


class OverwriteTable(_BatchTable):
    """A table that is fully overwritten by each batch."""

    def replace(self, rows: DataFrame, batch_name: str) -> None:
        """Overwrite the table with the rows, unless ``batch_name`` is already committed."""
        self._write(self._conformed(rows), batch_name, replaces=True)
        self._folder.release(self._folder.commits()[-GRACE_BATCHES - 1 :])

    def read(self) -> DataFrame:
        """Read the latest batch."""
        return self._load(self._folder.commits()[-1:])


class UpsertTable(_BatchTable):
    """A merge-on-read table with one row per key.

    ``reduce_fn`` reduces any rows of the table's schema to one row per key, and
    must give the same result when applied in stages. A merge then only has to
    write its own reduced batch, at a cost independent of the table size, and
    readers reduce across commits. Whenever ``compact_after`` commits each cover
    the same number of batches, they are compacted into one. So after n batches
    there are O(log n) active commits, and a row has been rewritten O(log n) times.

    Commits are sorted by the integer or string column ``sorted_by`` and use small
    Parquet pages. Looking up scattered keys then reads one page per key and commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        reduce_fn: Callable[[DataFrame], DataFrame],
        compact_after: int | None = None,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._reduce = reduce_fn
        self._compact_after = max(2, compact_after or COMPACT_AFTER)
        self._sorted_by = sorted_by

    def merge(self, rows: DataFrame, batch_name: str) -> None:
        """Upsert the rows. Does nothing if ``batch_name`` has already been merged."""
        commits = self._folder.commits()
        if batch_name in _get_batch_names(commits):
            return
        commit_number, span = len(commits) + 1, 1
        while commit_number % (span * self._compact_after) == 0:
            span *= self._compact_after
        rows = self._conformed(rows)
        to_compact = [
            commit
            for commit in _get_active_commits(commits)
            if commit.number > commit_number - span
        ]
        if to_compact:
            rows = rows.unionByName(self._load(to_compact))
            batch_name = (
                f"{batch_name}.snapshot{_get_first_batch_number(to_compact[0])}"
            )
        rows = self._reduce(rows)
        if self._sorted_by:
            rows = (
                rows.orderBy(self._sorted_by)
                if to_compact
                else rows.sortWithinPartitions(self._sorted_by)
            )
        self._write(rows, batch_name, **SHORT_PAGES if self._sorted_by else {})
        commits = self._folder.commits()
        self._folder.release(
            _get_active_commits(commits[:-GRACE_BATCHES]) + commits[-GRACE_BATCHES:]
        )

    def batches(self) -> set[str]:
        """Return the names of the merged batches."""
        return _get_batch_names(self._folder.commits())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current row for every key, or only for those in ``keys``, which should be a stored table."""
        rows = self._load(_get_active_commits(self._folder.commits()))
        if keys is not None and self._sorted_by in keys.columns:
            rows = filter_by_keys(rows, keys, self._sorted_by)
        if keys is not None and keys.columns != [self._sorted_by]:
            rows = rows.join(keys, keys.columns, "left_semi")
        return self._reduce(rows).select(*self._schema.names)


def _get_batch_names(commits: Sequence[Commit]) -> set[str]:
    return {_SNAPSHOT_SUFFIX_PATTERN.sub("", commit.label) for commit in commits}


def _get_first_batch_number(commit: Commit) -> int:
    snapshot_match = _SNAPSHOT_SUFFIX_PATTERN.search(commit.label)
    return int(snapshot_match["first"] or 1) if snapshot_match else commit.number


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been compacted into a later one, oldest first."""
    active_commits: list[Commit] = []
    for commit in reversed(commits):
        if not active_commits or commit.number < _get_first_batch_number(
            active_commits[-1]
        ):
            active_commits.append(commit)
    return active_commits[::-1]

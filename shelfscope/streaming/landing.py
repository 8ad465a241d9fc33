"""A landing table that normalizes source files that cannot be streamed directly into streamable Parquet.

A file stream has a single schema and reads a multiline CSV file in a single
task. New files therefore go through the batch readers first, which have neither limit.
Rows and source file names are committed together, so each file is ingested exactly once::

    landing/campaigns/000001-3fa9c1d2/rows/
    landing/campaigns/000001-3fa9c1d2/files/
    landing/campaigns/000001-3fa9c1d2.committed
"""

from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, split, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfscope.storage import filesystem
from shelfscope.storage.commits import CommitFolder
from shelfscope.storage.filesystem import join
from shelfscope.storage.scratch import materialize, scratch_scope
from shelfscope.storage.tables import create_empty_table

# Reads the given files, assigning ids above the given offset to rows without a ``row_id``.
Scan = Callable[[Sequence[str], int], DataFrame]

# Maximum files per commit. Bounds both the paths held in memory and the work lost on an interruption.
FILES_PER_LANDING = 5_000

_LEDGER_SCHEMA = "uri string, version struct<length: bigint, modificationTime: timestamp>, last_row_id bigint"


class LandingTable:
    """The rows of all files ingested from a source directory so far, cast to a single ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.path = path
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._schema = schema

    def has_begun(self) -> bool:
        """Return whether any file has been ingested."""
        return bool(self._folder.commits())

    def land(self, source_paths: Sequence[str], read_files: Scan) -> None:
        """Ingest the new files in ``source_paths``, which may be files or directories, in path order.

        An ingested file may be deleted from the source, but modifying it raises
        an error. Empty files are skipped until they have content.
        """
        files_df = self._spark.read.format("binaryFile").load(list(source_paths))
        version = struct("length", "modificationTime").alias("version")
        with scratch_scope():
            file_versions_df = files_df.select(
                col("_metadata.file_path").alias("uri"), version
            )
            pending_df = materialize(
                file_versions_df.join(self._ledger(), ["uri", "version"], "left_anti")
            )
            if modified_file := pending_df.join(
                self._ledger(), "uri", "left_semi"
            ).first():
                raise ValueError(
                    f"{unquote(modified_file.uri)} has changed since it was read; send corrections as new files"
                )
            for _ in range(0, pending_df.count(), FILES_PER_LANDING):
                with scratch_scope():
                    batch_files_df = (
                        pending_df.join(self._ledger(), "uri", "left_anti")
                        .orderBy("uri")
                        .limit(FILES_PER_LANDING)
                    )
                    self._folder.commit(
                        partial(self._write, materialize(batch_files_df), read_files)
                    )

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Read the ingested rows as a stream, excluding those from uncommitted writes."""
        stream_df = reader.schema(self._schema).parquet(
            join(filesystem.without_wildcards(self.path), "*", "rows")
        )
        commit_dir_name = element_at(split("_metadata.file_path", "/"), -3)
        return stream_df.filter(
            ~commit_dir_name.isin(self._folder.unfinished())
        ).select(*self._schema.names)

    def without_landed(self, source_df: DataFrame) -> DataFrame:
        """Filter a scan or stream of the source directory so that already ingested files are never opened."""
        if not self.has_begun():
            return source_df
        ingested_uris = [file.uri for file in self._ledger().select("uri").collect()]
        return source_df.filter(~col("_metadata.file_path").isin(ingested_uris))

    def _ledger(self) -> DataFrame:
        paths = [
            filesystem.without_wildcards(join(commit.path, "files"))
            for commit in self._folder.commits()
        ]
        schema = StructType.fromDDL(_LEDGER_SCHEMA)
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self._spark, schema)
        )

    def _write(self, files_df: DataFrame, read_files: Scan, commit_dir: str) -> None:
        row_id_offset = self._ledger().agg(F.max("last_row_id")).first()[0] or 0
        df = read_files(
            sorted(unquote(file.uri) for file in files_df.select("uri").collect()),
            row_id_offset,
        )
        df = df.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )
        df.write.parquet(join(commit_dir, "rows"))
        written_df = self._spark.read.schema(self._schema).parquet(
            filesystem.without_wildcards(join(commit_dir, "rows"))
        )
        files_df.withColumn(
            "last_row_id", written_df.agg(F.max("row_id")).scalar()
        ).write.parquet(join(commit_dir, "files"))

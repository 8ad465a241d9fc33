"""Helpers for reading input tables as streams and running queries until all available data is processed."""

import json
import math
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    shiftrightunsigned,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructField, StructType

from shelfscope.fields import (
    CAMPAIGN_COLUMN_ALIASES,
    LISTING_COLUMN_ALIASES,
    UNKNOWN_CATEGORY,
)
from shelfscope.operators.ranking import first_per_key
from shelfscope.sources.layouts import (
    resolve_aliased_column,
    is_schema_compatible,
    read_parquet_layouts,
    build_merged_schema,
)
from shelfscope.sources.tables import (
    SCHEMAS,
    list_empty_files,
    resolve_table_path,
    read_new_sheets,
    read_table,
)
from shelfscope.storage import filesystem
from shelfscope.storage.commits import CommitFolder
from shelfscope.storage.filesystem import join
from shelfscope.storage.tables import UpsertTable
from shelfscope.streaming.landing import LandingTable

# Process a backlog in several bounded micro-batches, so that an interruption does not lose all progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000

# By default Spark would skip a late file that is more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"
_CHECKPOINT_SUBDIR = "progress"
_SCHEMA_FILE = "schema.json"
_MOST_SCHEMA_BYTES = 2**24
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_COLUMN_ALIASES = {
    "campaigns": CAMPAIGN_COLUMN_ALIASES,
    "play_listings": LISTING_COLUMN_ALIASES,
}
_MISSING_COLUMN_DEFAULTS = {"seo_category": UNKNOWN_CATEGORY}


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, output_path: str
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A directory of Parquet, CSV or uploaded files is monitored for new files. A
    single file is static, so it is replayed from a copy split into several files.
    Campaign and listing columns are resolved from each file's own headers.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    typed_cols = [col(field.name).cast(field.dataType) for field in schema]
    path = resolve_table_path(spark, data_dir, table_name)
    if _is_upload_folder(path):
        files_df = (
            _create_stream_reader(spark, path)
            .schema(_BINARY_FILE_SCHEMA)
            .load(path, "binaryFile", recursiveFileLookup=True)
        )
        return _to_upload_rows(files_df).select(*typed_cols)
    replay_path = join(output_path, "replay", table_name)
    if not filesystem.is_directory(spark, path) or filesystem.exists(
        spark, replay_path
    ):
        path = _prepare_replay_copy(
            read_table(spark, data_dir, table_name).select(*typed_cols),
            path,
            replay_path,
        )
    elif table_name in _COLUMN_ALIASES:
        return _read_sheet_stream(spark, path, table_name, schema, output_path)
    return _create_stream_reader(spark, path).schema(schema).parquet(path)


def _read_sheet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    target_schema: StructType,
    output_path: str,
) -> DataFrame:
    """Stream Parquet files compatible with the merged schema directly, and all other files via a landing table."""
    landing_table = LandingTable(
        spark, join(output_path, "landing", table_name), target_schema
    )

    def ingest_and_stream(source_paths: Sequence[str]) -> DataFrame:
        if source_paths:
            landing_table.land(
                source_paths, partial(read_new_sheets, spark, folder, table_name)
            )
        return landing_table.stream(
            _create_stream_reader(
                spark, landing_table.path if landing_table.has_begun() else folder
            )
        )

    if folder.endswith(".csv"):
        return ingest_and_stream([folder])

    aliases = {
        column: list(
            dict.fromkeys([column, *_COLUMN_ALIASES[table_name].get(column, ())])
        )
        for column in target_schema.names
    }
    expected_schema = StructType(
        [
            StructField(alias, field.dataType)
            for field in target_schema
            for alias in aliases[field.name]
        ]
    )
    schema_groups = [
        (df.schema, df.inputFiles()) for df in read_parquet_layouts(spark, folder)
    ]
    schemas_by_frequency = [
        schema for schema, _ in sorted(schema_groups, key=lambda group: -len(group[1]))
    ]
    merged_schema = _resolve_merged_schema(
        CommitFolder(spark, join(output_path, "in_place", table_name)),
        schemas_by_frequency,
        expected_schema,
    )
    incompatible_files = [
        unquote(file)
        for schema, files in schema_groups
        if not is_schema_compatible(schema, merged_schema)
        for file in files
    ]
    landed_df = ingest_and_stream(
        [filesystem.without_wildcards(file) for file in incompatible_files]
    )
    resolved_cols = [
        resolve_aliased_column(
            merged_schema,
            aliases[field.name],
            field.dataType,
            _MISSING_COLUMN_DEFAULTS.get(field.name),
        ).alias(field.name)
        for field in target_schema
    ]
    return (
        landing_table.without_landed(
            _create_stream_reader(spark, folder).schema(merged_schema).parquet(folder)
        )
        .select(*resolved_cols)
        .union(landed_df)
    )


def _resolve_merged_schema(
    schema_store: CommitFolder,
    file_schemas: Sequence[StructType],
    expected_schema: StructType,
) -> StructType:
    """Return the merged schema, saving it before any file is read so that a restart routes each file the same way."""
    spark = schema_store.spark
    saved_schema = StructType()
    if schema_store.commits():
        schema_json = filesystem.read_first_bytes(
            spark, join(schema_store.current().path, _SCHEMA_FILE), _MOST_SCHEMA_BYTES
        )
        saved_schema = StructType.fromJson(json.loads(schema_json))
    merged_schema = build_merged_schema(file_schemas, expected_schema, saved_schema)
    if merged_schema != saved_schema:
        schema_store.commit(
            lambda folder: filesystem.create_file(
                spark, join(folder, _SCHEMA_FILE), merged_schema.json()
            )
        )
    return merged_schema


def read_empty_uploads(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Return the empty files in an upload directory, which the file stream skips, or None for other input types."""
    path = resolve_table_path(spark, data_dir, table_name)
    return (
        _to_upload_rows(list_empty_files(spark, path).withColumn("content", lit(b"")))
        if _is_upload_folder(path)
        else None
    )


def _is_upload_folder(path: str) -> bool:
    return not path.endswith((".parquet", ".csv"))


def _to_upload_rows(files_df: DataFrame) -> DataFrame:
    file_id = shiftrightunsigned(xxhash64("path"), 1)
    file_name = substring_index("path", "/", -1)
    return files_df.select(
        file_id.alias("file_id"), file_name.alias("file_name"), "content"
    )


def _create_stream_reader(spark: SparkSession, folder: str) -> DataStreamReader:
    files_per_batch = min(
        max(1, filesystem.get_disk_usage(spark, folder).files // BACKLOG_BATCHES),
        MAX_FILES_PER_BATCH,
    )
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def _prepare_replay_copy(rows: DataFrame, source_path: str, replay_path: str) -> str:
    replay_store = CommitFolder(rows.sparkSession, replay_path)
    fingerprint = filesystem.fingerprint(rows.sparkSession, source_path)
    if any(commit.label != fingerprint for commit in replay_store.commits()):
        raise ValueError(
            f"{source_path} has changed since it was replayed; keep a growing input as a folder from the start"
        )
    return replay_store.commit(partial(_write_replay_files, rows), fingerprint).path


def _write_replay_files(rows: DataFrame, folder: str) -> None:
    spark = rows.sparkSession
    order_col = rows.columns[0]
    rows_per_file = math.ceil(rows.count() / BACKLOG_BATCHES)
    rows.sortWithinPartitions(order_col).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(folder)
    # A file stream orders files by modification time. These were all written at once, so stagger their timestamps.
    start_millis = filesystem.get_modified_millis(spark, folder)
    for index, file_name in enumerate(filesystem.list_names(spark, folder)):
        filesystem.set_modified_millis(
            spark, join(folder, file_name), start_millis + 1000 * index
        )


def run_available_now(writer: DataStreamWriter, output_path: str) -> None:
    """Process all available data, resuming from the checkpoint in ``output_path``."""
    query = (
        writer.option("checkpointLocation", join(output_path, _CHECKPOINT_SUBDIR))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its name. A restart may replay the last batch."""
    writer = stream_df.writeStream.outputMode(mode)
    run_available_now(
        writer.foreachBatch(
            lambda rows, batch_id: process_batch(rows, f"batch_{batch_id:010d}")
        ),
        output_path,
    )


def upsert_aggregate(
    agg_df: DataFrame, keys: Sequence[str], output_path: str, table_name: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table, writing only the groups that each micro-batch changed."""
    table = UpsertTable(
        agg_df.sparkSession,
        join(output_path, table_name),
        agg_df.withColumn("batch", lit("")).schema,
        lambda rows: first_per_key(rows, keys, [desc("batch")]),
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in table.batches():
            # Consume the replayed batch anyway: Spark only commits the aggregation state when the batch is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df.withColumn("batch", lit(batch_name)), batch_name)

    run_foreach_batch(agg_df, output_path, upsert_batch, mode="update")
    return table.read().drop("batch")

"""Readers for the input tables in a data directory.

Table ``name`` is stored as ``name.parquet`` (a file or a directory). Campaigns and
Play listings may instead be ``name.csv``, and a table of uploaded files may be a
plain directory ``name`` containing the raw files. Headers may differ between the
files in a campaigns or listings directory.
"""

import logging
import math
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_replace,
    substring_index,
    timestamp_millis,
    try_validate_utf8,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfscope.fields import CAMPAIGN_COLUMN_ALIASES, LISTING_COLUMN_ALIASES
from shelfscope.functions.arrays import array_literal
from shelfscope.functions.columns import column
from shelfscope.operators.campaigns import conform_campaigns
from shelfscope.operators.conform import (
    ensure_columns,
    normalize_headers,
    resolve_aliases,
    resolve_key,
)
from shelfscope.operators.joins import broadcast_if_small
from shelfscope.operators.ranking import with_row_number
from shelfscope.sources.csv_files import csv_scan
from shelfscope.sources.layouts import parquet_scan
from shelfscope.storage import filesystem
from shelfscope.storage.commits import CommitFolder
from shelfscope.storage.sinks import CSV_DIALECT, get_published_path
from shelfscope.storage.tables import create_empty_table

log = logging.getLogger(__name__)


def _text_columns(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


_TEXT_FILE_SCHEMA = "file_id bigint, file_name string, content string"

FILE_TABLE_SCHEMAS = {
    "campaign_workbooks": "file_id bigint, file_name string, content binary",
    "listing_files": _TEXT_FILE_SCHEMA,
    "store_dumps": _TEXT_FILE_SCHEMA,
    "insight_files": _TEXT_FILE_SCHEMA,
    "creative_files": _TEXT_FILE_SCHEMA,
}
SHEET_TABLE_SCHEMAS = {
    "campaigns": "row_id bigint, reported_at timestamp_ntz, "
    + _text_columns(CAMPAIGN_COLUMN_ALIASES),
    "play_listings": "row_id bigint, scraped_at timestamp_ntz, "
    + _text_columns(LISTING_COLUMN_ALIASES),
}
# The first column of every table defines the ingestion order.
SCHEMAS = {
    **SHEET_TABLE_SCHEMAS,
    **FILE_TABLE_SCHEMAS,
    "store_requests": "request_id bigint, app_id bigint, requested_at timestamp_ntz",
    "store_responses": "fetch_id bigint, app_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "model_replies": "reply_id bigint, app string, prompt string, reply string, failure string",
}

# JSON files above this size are not read as a single row.
MAX_WHOLE_FILE_BYTES = 32 * 2**20

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20
# Spark's minimum split size. When parsing is expensive, much smaller inputs justify their own task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 48 * 2**10


class MissingInputError(FileNotFoundError):
    """Raised when a required job input does not exist."""


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path in the first supported format that exists."""
    candidates = [f"{name}.parquet"]
    if name in SHEET_TABLE_SCHEMAS:
        candidates.append(f"{name}.csv")
    if name in FILE_TABLE_SCHEMAS:
        candidates.append(name)
    for candidate in candidates:
        path = filesystem.join(data_dir, candidate)
        if filesystem.exists(spark, path):
            return path
    raise MissingInputError(
        f"Input '{name}' is missing: {data_dir} holds no {' or '.join(candidates)}"
    )


def has_own_row_ids(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table's ``row_id`` is stored rather than generated on read."""
    path = resolve_table_path(spark, data_dir, name)
    return not path.endswith(".csv") or "row_id" in map(
        str.lower, read_csv(spark, path).columns
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    missing_ok: bool = False,
    spread: bool = False,
    extra_columns: bool = False,
) -> DataFrame:
    """Read an input table with at least the columns of its declared schema.

    With ``missing_ok``, a missing table is read as empty instead of raising. Use
    ``spread`` before expensive parsing: it repartitions a table whose scan would leave
    most cores idle and has no effect on a large one. Play listings keep undeclared
    columns only with ``extra_columns``; campaigns always keep them.
    """
    try:
        path = resolve_table_path(spark, data_dir, name)
    except MissingInputError as error:
        if not missing_ok:
            raise
        log.warning("%s; treating it as empty", error)
        return create_empty_table(spark, StructType.fromDDL(SCHEMAS[name]))
    df = _scan(spark, path, name, extra_columns)
    return repartition_small_scan(df, path, SCHEMAS[name].split()[0]) if spread else df


def read_new_sheets(
    spark: SparkSession, folder: str, name: str, files: Sequence[str], rows_before: int
) -> DataFrame:
    """Read the given campaign or listing files. Generated CSV row IDs are offset by ``rows_before``."""
    conform = _conform_campaign_table if name == "campaigns" else _conform_listing_table
    if folder.endswith(".csv"):
        return csv_scan(spark, folder, conform, files, rows_before)
    return parquet_scan(spark, folder, conform, files)


def read_files_by_size(
    spark: SparkSession, data_dir: str, name: str, *, missing_ok: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Split a table of uploaded files into those within ``MAX_WHOLE_FILE_BYTES`` and larger ones (None if there are none).

    Large files are returned as ``(file_id, file_name, path, uri, length)``. Only plain directories are split by size.
    """
    folder = filesystem.join(data_dir, name)
    if filesystem.exists(spark, f"{folder}.parquet") or not filesystem.exists(
        spark, folder
    ):
        return (
            read_table(spark, data_dir, name, missing_ok=missing_ok, spread=True),
            None,
        )
    files_df = _read_numbered_files(spark, folder, as_text=True)
    is_large = col("length") > MAX_WHOLE_FILE_BYTES
    large_files_df = files_df.filter(is_large).drop("content")
    return files_df.filter(~is_large).select("file_id", "file_name", "content"), (
        None if large_files_df.isEmpty() else large_files_df
    )


def repartition_small_scan(df: DataFrame, path: str, id_column: str) -> DataFrame:
    """Repartition the table read from ``path`` if its scan would leave most cores idle."""
    spark = df.sparkSession
    file_count, total_bytes = filesystem.get_disk_usage(spark, path)
    if path.endswith(".parquet") and not filesystem.is_directory(spark, path):
        scan_tasks = min(
            filesystem.count_parquet_row_groups(spark, path),
            math.ceil(total_bytes / _MIN_SPLIT_BYTES),
        )
    else:
        scan_tasks = max(file_count, total_bytes // _ROW_GROUP_BYTES)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(target_partitions, id_column)
        if target_partitions > 2 * scan_tasks
        else df
    )


def read_published(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read the current version of a table that an upstream job published at ``path``."""
    try:
        return spark.read.parquet(get_published_path(spark, path))
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        raise MissingInputError(
            f"The {description} at {path} is missing or unreadable"
        ) from error


def read_written_lines(
    spark: SparkSession, path: str, *, current_only: bool = False
) -> DataFrame:
    """Read ``(file_name, line)`` from all commits at a path, or only the latest. A missing directory yields a null line."""
    commit_paths = [commit.path for commit in CommitFolder(spark, path).commits()][
        -1 if current_only else 0 :
    ]
    existing_paths = [
        folder for folder in commit_paths if filesystem.exists(spark, folder)
    ]
    missing_paths = (
        sorted(set(commit_paths) - set(existing_paths)) if commit_paths else [path]
    )
    missing_df = spark.range(0, 1, numPartitions=1).select(
        explode(array_literal(missing_paths, "string")).alias("file_name"),
        lit(None).cast("string").alias("line"),
    )
    return (
        missing_df.union(
            spark.read.text(existing_paths).select("_metadata.file_path", "value")
        )
        if existing_paths
        else missing_df
    )


def _scan(spark: SparkSession, path: str, name: str, extra_columns: bool) -> DataFrame:
    scan_sheets = csv_scan if path.endswith(".csv") else parquet_scan
    if name == "campaigns":
        return scan_sheets(spark, path, _conform_campaign_table)
    if name == "play_listings" and (
        path.endswith(".csv") or extra_columns or filesystem.is_directory(spark, path)
    ):
        return scan_sheets(
            spark, path, lambda raw: _conform_listing_table(raw, extra_columns)
        )
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return folder_scan(spark, path, as_text=name != "campaign_workbooks")


def _conform_campaign_table(raw: DataFrame) -> DataFrame:
    return _cast_arrival_columns(conform_campaigns(raw), "reported_at")


def _conform_listing_table(raw: DataFrame, extra_columns: bool = False) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["play_listings"])
    if raw.schema == schema:
        return raw
    normalized_df = resolve_key(
        normalize_headers(raw, strip=False), "app", LISTING_COLUMN_ALIASES["app"]
    )
    null_defaults = dict.fromkeys(LISTING_COLUMN_ALIASES, lit(None).cast("string"))
    listings_df = _cast_arrival_columns(
        ensure_columns(
            resolve_aliases(normalized_df, LISTING_COLUMN_ALIASES), null_defaults
        ),
        "scraped_at",
    )
    undeclared_columns = [
        column(name)
        for name in listings_df.columns
        if extra_columns and name not in schema.names
    ]
    return listings_df.select(
        *[col(field.name).cast(field.dataType) for field in schema], *undeclared_columns
    )


def _cast_arrival_columns(df: DataFrame, timestamp_column: str) -> DataFrame:
    df = ensure_columns(df, {timestamp_column: lit(None)})
    return df.withColumns(
        {
            "row_id": col("row_id").cast("bigint"),
            timestamp_column: col(timestamp_column).try_cast("timestamp_ntz"),
        }
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files that share a header, as written by ``csv_sink``. Columns are strings unless ``schema`` is given.

    ``multiline`` allows quoted line breaks but prevents a file from being split across tasks.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema=schema, multiLine=multiline, enforceSchema=False
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, modificationTime)`` for a directory's zero-byte files, which Spark lists but never reads."""
    files_df, empty_paths = filesystem.read_binary_files(spark, folder), []
    if filesystem.get_disk_usage(spark, folder).files > files_df.count():
        listed_df = spark.createDataFrame(
            [(unquote(uri),) for uri in files_df.inputFiles()], "path string"
        )
        # inputFiles() renders an empty URI authority as two extra slashes; strip them so the join keys match.
        listed_df = listed_df.withColumn(
            "path", regexp_replace("path", r"\A(\w+:)///", "$1/")
        )
        empty_paths = [
            row.path for row in listed_df.join(files_df, "path", "left_anti").collect()
        ]
    paths_with_mtime = [
        (path, filesystem.get_modified_millis(spark, path)) for path in empty_paths
    ]
    empty_files_df = spark.createDataFrame(
        paths_with_mtime, "path string, millis bigint"
    )
    return empty_files_df.select(
        "path", timestamp_millis("millis").alias("modificationTime")
    )


def folder_scan(spark: SparkSession, folder: str, as_text: bool) -> DataFrame:
    """Read a directory's files as ``(file_id, file_name, content)``, numbered from oldest to newest.

    With ``as_text``, a file that is not valid UTF-8 has null content, which the parsers report.
    """
    return _read_numbered_files(spark, folder, as_text).select(
        "file_id", "file_name", "content"
    )


def _read_numbered_files(spark: SparkSession, folder: str, as_text: bool) -> DataFrame:
    empty_files_df = list_empty_files(spark, folder).withColumns(
        {"length": lit(0), "content": lit(b"")}
    )
    files_df = filesystem.read_binary_files(spark, folder).withColumn(
        "uri", col("_metadata.file_path")
    )
    files_df = files_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).withColumn("path_id", xxhash64("path"))
    sort_columns = ["modificationTime", "path"]
    file_ids_df = with_row_number(
        files_df.select(*sort_columns, "path_id"), sort_columns, "file_id"
    )
    content = (
        try_validate_utf8(col("content").cast("string")) if as_text else col("content")
    )
    numbered_df = files_df.join(
        broadcast_if_small(file_ids_df.select("path_id", "file_id")), "path_id"
    )
    return numbered_df.withColumns(
        {"file_name": substring_index("path", "/", -1), "content": content}
    )

"""Output sinks. Each sink atomically replaces the version at its path and returns the new directory."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    map_from_entries,
    size,
    struct,
    to_json,
    when,
)

from shelfscope.functions.columns import ColumnOrName
from shelfscope.functions.display import render_template
from shelfscope.functions.text import strip
from shelfscope.storage import filesystem, scratch
from shelfscope.storage.commits import CommitFolder

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the checkpoint directory."""
    return str(output_dir) if output_dir else scratch.new_scratch_path(spark, "output")


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` with a new directory and commit it as the current version at ``path``."""
    version_dir = CommitFolder(spark, path).commit(write_fn, replaces=True).path
    log.info("Published %s", version_dir)
    return version_dir


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the current version at ``path``."""
    return CommitFolder(spark, path).current().path


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a committed version exists at ``path``."""
    return bool(CommitFolder(spark, path).commits())


def superseded(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """List the directories at ``path`` that a retention job can delete while keeping the latest ``keep`` versions."""
    return CommitFolder(spark, path).superseded(keep)


def table_sink(df: DataFrame, path: str) -> DataFrame:
    """Publish a Parquet table and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(publish(spark, path, df.write.parquet))


def csv_sink(df: DataFrame, path: str) -> str:
    """Publish UTF-8 CSV files with a header; nulls are written as empty fields."""
    return publish(df.sparkSession, path, df.write.options(**CSV_DIALECT).csv)


def json_sink(df: DataFrame, path: str) -> str:
    """Publish UTF-8 JSON Lines files with explicit nulls."""
    return publish(df.sparkSession, path, df.write.options(**KEEP_NULLS_OPTIONS).json)


def text_sink(
    df: DataFrame, text_col: ColumnOrName, path: str, partition_cols: Sequence[str] = ()
) -> str:
    """Publish UTF-8 text files. A row's text is never split across files, even if it contains line breaks."""
    return publish(
        df.sparkSession,
        path,
        df.select(text_col, *partition_cols).write.partitionBy(*partition_cols).text,
    )


def text_block_sink(df: DataFrame, category_col: str, body_col: str, path: str) -> str:
    """Publish ad copy as text blocks, each with a category header, the stripped body and a blank line."""
    block = render_template(
        "=== Category: {category} ===\n{body}\n",
        category=category_col,
        body=strip(body_col),
    )
    return text_sink(df, block, path)


def document_sink(spark: SparkSession, text: str, path: str, file_name: str) -> str:
    """Publish a short text, such as a top-k report, as a single UTF-8 file named ``file_name``."""
    return publish(
        spark,
        path,
        lambda version_dir: filesystem.create_file(
            spark, filesystem.join(version_dir, file_name), text + "\n"
        ),
    )


def keyed_json_sink(
    top_k_df: DataFrame, key_col: str, rank_col: str, path: str, file_name: str
) -> str:
    """Publish top-k rows, in rank order, as one JSON object mapping ``key_col`` to a record of the other columns."""
    record = struct(
        *[name for name in top_k_df.columns if name not in (key_col, rank_col)]
    )
    sorted_entries = array_sort(
        collect_list(struct(rank_col, struct(key_col, record).alias("entry"))),
        lambda left, right: (left[rank_col] - right[rank_col]).cast("int"),
    )
    json_col = to_json(
        map_from_entries(sorted_entries["entry"]),
        KEEP_NULLS_OPTIONS | {"pretty": "true"},
    )
    return document_sink(
        top_k_df.sparkSession, top_k_df.agg(json_col).first()[0], path, file_name
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed ``df`` and a getter for its row count after the first action. Avoids a separate pass."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def publish_rejects(rejects_df: DataFrame, path: str, description: str) -> None:
    """Publish rejected input records and log a warning if there are any."""
    rejects_df, get_row_count = with_row_counter(rejects_df)
    version_dir = publish(rejects_df.sparkSession, path, rejects_df.write.parquet)
    if get_row_count():
        log.warning("%d %s; see %s", get_row_count(), description, version_dir)


def filter_parse_errors(
    parsed_df: DataFrame, path: str, description: str, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint a file parser's output, publish rows with a ``problem`` as rejects and return the valid rows."""
    parsed_df = scratch.checkpoint(parsed_df)
    file_cols = [name for name in ("file_id", "file_name") if name in parsed_df.columns]
    errors_df = parsed_df.dropna(subset="problem").select(
        *file_cols, "problem", *detail_cols
    )
    publish_rejects(errors_df, path, f"{description} could not be used")
    return parsed_df.filter(col("problem").isNull()).drop("problem")


def quarantine_sink(validated_df: DataFrame, path: str) -> DataFrame:
    """Publish all rows in one pass, quarantining those with a non-empty ``problems`` array, and return the latter.

    The output is partitioned into ``verdict=accepted`` and ``verdict=quarantined``.
    """
    spark = validated_df.sparkSession
    labeled_df = validated_df.withColumn(
        "verdict", when(size("problems") > 0, "quarantined").otherwise("accepted")
    )
    version_dir = publish(spark, path, labeled_df.write.partitionBy("verdict").parquet)
    return (
        spark.read.schema(labeled_df.schema)
        .parquet(version_dir)
        .filter(col("verdict") == "quarantined")
        .drop("verdict")
    )


def summary_sink(metrics_df: DataFrame, path: str) -> str:
    """Collect and log a small set of run metrics, and publish them as ``summary.json``."""
    summary_json = json.dumps(
        [row.asDict() for row in sorted(metrics_df.collect())], ensure_ascii=False
    )
    log.info("%s: %s", path, summary_json)
    return document_sink(metrics_df.sparkSession, summary_json, path, "summary.json")

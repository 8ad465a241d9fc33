"""Ad-copy files: blocks that each start with ``=== Category: NAME ===``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    split,
    substring_index,
    when,
)

from shelfscope.functions.text import strip, normalize_newlines

BLOCK_START = "=== Category:"
BLOCK_DELIMITER = "==="


def text_block_scan(files_df: DataFrame) -> DataFrame:
    """Return one row per block with ``block_no`` and its stripped ``category`` and ``body``.

    The category ends at the first delimiter and the body at the second; without a delimiter
    the body is empty. Text before the first block is ignored. Line endings are normalized to LF.
    """
    text = normalize_newlines("content")
    blocks_df = files_df.select(
        "file_id", posexplode(split(text, BLOCK_START)).alias("block_no", "block")
    )
    parts = split("block", BLOCK_DELIMITER, 3)
    return blocks_df.filter(col("block_no") > 0).select(
        "file_id",
        "block_no",
        strip(parts[0]).alias("category"),
        strip(coalesce(get(parts, 1), lit(""))).alias("body"),
    )


def read_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``text_block_sink`` output with ``text_block_scan``, splitting files across tasks at block boundaries."""
    blocks_df = spark.read.text(folder, lineSep=BLOCK_START)
    return text_block_scan(
        blocks_df.select(lit(1), concat(lit(BLOCK_START), "value")).toDF(
            "file_id", "content"
        )
    )


def normalize_block_body(text_column: str) -> Column:
    """Return the text as it would appear after a write/read round trip as a block body."""
    return strip(substring_index(normalize_newlines(text_column), BLOCK_DELIMITER, 1))


def files_without_blocks(files_df: DataFrame) -> DataFrame:
    """Return the files that yield no blocks, with the reason in ``problem``."""
    content = col("content")
    problem = when(content.isNull(), "no readable content").when(
        ~content.contains(BLOCK_START), "no blocks"
    )
    return files_df.select("file_id", "file_name", problem.alias("problem")).dropna(
        subset="problem"
    )

"""Hash-bucketed published tables that support point lookups by key without a full scan."""

import json
import math
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64
from pyspark.sql.types import StructType

from shelfscope.functions.columns import column
from shelfscope.storage import filesystem
from shelfscope.storage.scratch import materialize
from shelfscope.storage.sinks import publish, get_published_path
from shelfscope.storage.tables import create_empty_table

ROWS_PER_BUCKET = 1_000_000

_MIN_BUCKETS = 8
_ROWS_PER_PAGE = 1_000
_LAYOUT_FILE = "_layout.json"
_MOST_LAYOUT_BYTES = 2**24


class LookupTable:
    """Reader for the current version of a table that ``lookup_sink`` published at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = get_published_path(spark, path)
        layout = json.loads(
            filesystem.read_first_bytes(
                spark, filesystem.join(self._folder, _LAYOUT_FILE), _MOST_LAYOUT_BYTES
            )
        )
        self._key = layout["key"]
        self._buckets = layout["buckets"]
        self._schema = StructType.fromJson(layout["schema"])

    def read(self) -> DataFrame:
        """Read all rows, including the ``bucket`` partition column."""
        return self._spark.read.schema(
            StructType(list(self._schema)).add("bucket", "integer")
        ).parquet(self._folder)

    def get(self, *keys: str) -> DataFrame:
        """Return the rows for the given keys, listing and reading only the matching buckets."""
        buckets = {zlib.crc32(key.encode()) % self._buckets for key in keys}
        bucket_paths = [
            filesystem.join(self._folder, f"bucket={bucket}") for bucket in buckets
        ]
        existing_paths = [
            path for path in bucket_paths if filesystem.exists(self._spark, path)
        ]
        if not existing_paths:
            return create_empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(*existing_paths)
            .filter(col(self._key).isin(*keys))
        )


def lookup_sink(
    df: DataFrame, key_column: str, path: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> LookupTable:
    """Publish the rows with a non-null ``key_column`` (a string column), partitioned by hash bucket.

    The bucket count scales with the table size. Rows are sorted by key within
    each bucket, so page indexes locate existing keys, while a Bloom filter rules
    out missing ones. A heavily skewed key is written by multiple tasks.
    """
    spark = df.sparkSession
    materialized_df = materialize(df.dropna(subset=key_column))
    bucket_count = max(
        _MIN_BUCKETS, math.ceil(materialized_df.count() / rows_per_bucket)
    )
    bucketed_df = materialized_df.withColumn(
        "bucket", (crc32(col(key_column).cast("binary")) % bucket_count).cast("int")
    )
    options = {
        f"parquet.bloom.filter.enabled#{key_column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.page.row.count.limit": _ROWS_PER_PAGE,
    }

    def write(folder: str) -> None:
        sorted_df = bucketed_df.orderBy(
            "bucket", key_column, xxhash64(*map(column, materialized_df.columns))
        )
        sorted_df.write.partitionBy("bucket").options(**options).parquet(folder)
        layout = {
            "key": key_column,
            "buckets": bucket_count,
            "schema": materialized_df.schema.jsonValue(),
        }
        filesystem.create_file(
            spark, filesystem.join(folder, _LAYOUT_FILE), json.dumps(layout)
        )

    publish(spark, path, write)
    return LookupTable(spark, path)

"""Schemas and a reader for corpus tables, each stored as ``NAME.parquet``, plus helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from shelfscope.sources.tables import resolve_table_path, repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MiB, unless the session already sets a limit.

    With full documents, Spark's default batches take tens of megabytes and are
    copied several times in off-heap memory, which executors are slow to release.
    Call this from jobs only; operators must not modify the session config.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a corpus table as stored. With ``spread``, repartition it if the scan would leave most cores idle."""
    path = resolve_table_path(spark, data_dir, name)
    df = spark.read.parquet(path)
    return repartition_small_scan(df, path, SCHEMAS[name].split()[0]) if spread else df


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a compact join key from the document id and text hash. It is never null, so it is safe in any join."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting each input row in a struct to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))

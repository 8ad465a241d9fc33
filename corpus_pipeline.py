"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return the
``documents`` schema. Every result is checkpointed to shared storage, so losing an
executor only reruns tasks of the current stage. All stages process texts of any
length without truncation, ignore extra columns, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfscope.llm.boilerplate import remove_boilerplate
from shelfscope.llm.jobs import SOURCE_WEIGHTS
from shelfscope.llm.mixing import plan_mix
from shelfscope.llm.near_duplicates import drop_near_duplicates
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.quality import (
    ACCEPT_FROM,
    is_held_out,
    quality_score,
    train_quality_model,
)
from shelfscope.llm.tables import read_corpus_table, configure_arrow_batch_size
from shelfscope.llm.tokenizing import TokenEncoder
from shelfscope.llm.verification import SimilarityConfig
from shelfscope.llm.words import WORD_PATTERN
from shelfscope.storage.scratch import ScratchTableManager, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are scored like any other, and duplicate rows are kept or
    dropped together. If there are no labels, all documents are kept.
    """
    configure_arrow_batch_size(spark)
    model = train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return docs.select(*DOCUMENT_COLUMNS).filter(
        quality_score(spark, model) >= ACCEPT_FROM
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and drop documents left without words.

    Each line is kept in its first document so that a widely copied article is not
    lost entirely. Documents that were already null or blank are kept.
    Duplicate rows are cleaned identically and are not deduplicated.
    """
    cleaned_df = remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), "source", keep_first=True
    )
    is_unchanged = size("removed_lines") == 0
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words are all kept, except that rows with the same id and text are deduplicated.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights. Copies keep the original id.

    Null and empty texts have zero weight and are sampled like any other. Rows with the same id are sampled together.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including null and empty texts, into 1024-token sequences, with copies in separate sequences."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, TokenEncoder(), length=1024, repeats_apart=True)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    scratch_tables = ScratchTableManager()
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch_tables.store(stage(spark, docs, sf_dir))
        scratch_tables.free_all_but_last()
    return docs

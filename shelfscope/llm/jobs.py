"""Jobs that run each corpus operator on the full tables in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct

from shelfscope.llm.boilerplate import MIN_SITES, remove_boilerplate
from shelfscope.llm.clustering import cluster_embeddings
from shelfscope.llm.importance import HashedNgrams, sample_documents, fit_importance
from shelfscope.llm.main_text import (
    SAMPLE_PAGES,
    extract_main_text,
    label_by_markup,
    train_token_weights,
)
from shelfscope.llm.maxscore import quantized_terms, top_inner_products
from shelfscope.llm.mixing import plan_mix
from shelfscope.llm.near_duplicates import near_duplicate_groups
from shelfscope.llm.nearest import build_index
from shelfscope.llm.packing import pack_documents, explode_pieces
from shelfscope.llm.quality import (
    ACCEPT_FROM,
    is_held_out,
    quality_score,
    train_quality_model,
)
from shelfscope.llm.tables import doc_id, read_corpus_table, configure_arrow_batch_size
from shelfscope.llm.tiles import filter_finite_vectors
from shelfscope.llm.token_ledger import (
    GROUP_COLUMNS,
    MEASURE_COLUMNS,
    TokenLedger,
    count_tokens,
)
from shelfscope.llm.token_records import read_token_records, write_token_records
from shelfscope.llm.tokenizing import TokenEncoder
from shelfscope.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from shelfscope.llm.verification import SimilarityConfig
from shelfscope.sources.tables import resolve_table_path
from shelfscope.storage.filesystem import exists, fingerprint, join
from shelfscope.storage.scratch import materialize
from shelfscope.storage.sinks import resolve_output_dir

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def _read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents", spread: bool = True
) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_corpus_table(spark, data_dir, name, spread=spread)


def _commit_batch(
    ledger: TokenLedger, spark: SparkSession, data_dir: str, tokenizer: str | None
) -> str:
    """Commit the documents and deletions as one batch, and return its id (input fingerprint and tokenizer version)."""
    encoder = TokenEncoder(tokenizer)
    input_paths = [resolve_table_path(spark, data_dir, "documents")]
    deletions_df = None
    if exists(spark, path := join(data_dir, "deletions.parquet")):
        input_paths = [*input_paths, path]
        deletions_df = spark.read.parquet(path)
    batch_id = (
        f"{fingerprint(spark, *input_paths)}-{encoder.version.rpartition('@')[2]}"
    )
    ledger.commit(
        batch_id, count_tokens(_read_texts(spark, data_dir), encoder), deletions_df
    )
    return batch_id


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Idempotently commit a batch to the ``ledger`` and return the totals by source, language and tokenizer.

    Any ``doc_id`` listed in the optional ``deletions`` table is deleted first,
    then ``documents`` are upserted by id.
    """
    ledger = TokenLedger(spark, join(resolve_output_dir(spark, output_dir), "ledger"))
    _commit_batch(ledger, spark, data_dir, tokenizer)
    return ledger.totals()


def token_totals_with_takedowns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Commit a batch as in ``token_totals``, then delete the documents flagged as toxic in ``labels``.

    Returns the totals before the takedowns, with the totals after them in
    ``_left`` columns such as ``n_tokens_left``.
    """
    ledger = TokenLedger(spark, join(resolve_output_dir(spark, output_dir), "ledger"))
    batch_id = _commit_batch(ledger, spark, data_dir, tokenizer)
    takedown_batch_id = f"{batch_id}-takedowns-{fingerprint(spark, resolve_table_path(spark, data_dir, 'labels'))}"
    ledger.commit(
        takedown_batch_id,
        deletions=read_corpus_table(spark, data_dir, "labels").filter(
            col("toxic") == 1
        ),
    )
    group_key = struct(*GROUP_COLUMNS).alias("group")
    remaining_columns = [f"{name}_left" for name in MEASURE_COLUMNS]
    remaining_df = (
        ledger.totals(takedown_batch_id)
        .select(group_key, *MEASURE_COLUMNS)
        .toDF("group", *remaining_columns)
    )
    return (
        ledger.totals(batch_id)
        .select("*", group_key)
        .join(remaining_df, "group", "left")
        .drop("group")
        .fillna(0, remaining_columns)
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as binary ``tokens``, then read them back and return each record's offset and checksum."""
    path = join(resolve_output_dir(spark, output_dir), "tokens")
    write_token_records(
        _read_texts(spark, data_dir, spread=False), path, TokenEncoder(tokenizer)
    )
    return read_token_records(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL according to ``rules``, which defaults to ``URL_RULES``."""
    if rules is None:
        rules = spark.createDataFrame(
            list(URL_RULES), "host string, path string, verdict string"
        )
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, and return the position and checksum of every piece."""
    docs_df = _read_texts(spark, data_dir)
    pieces_df = explode_pieces(pack_documents(docs_df, TokenEncoder(tokenizer), length))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def inner_product_matches(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k inner products of quantized embeddings, for ids divisible by ``query_every``."""
    vectors_df = filter_finite_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    quantized_df = materialize(
        vectors_df.select("vec_id", quantized_terms("embedding").alias("terms"))
    )
    return top_inner_products(
        quantized_df.filter(col("vec_id") % query_every == 0), quantized_df, k
    )


def lines_deduplicated(
    spark: SparkSession, data_dir: str, *, min_sites: int = MIN_SITES
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_sites`` sources, keeping each only in its first document."""
    docs_df = _read_texts(spark, data_dir).select(doc_id(), "source", "text")
    cleaned_df = remove_boilerplate(docs_df, "source", min_sites, keep_first=True)
    return cleaned_df.select(
        "doc_id", "text", size("removed_lines").cast("bigint").alias("n_removed_lines")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out 20% of the labels, and score every document."""
    docs_df = _read_texts(spark, data_dir)
    model = train_quality_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = docs_df.select(
        doc_id(),
        is_held_out().alias("held_out"),
        quality_score(spark, model).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= ACCEPT_FROM).cast("int"))


def near_duplicates(
    spark: SparkSession, data_dir: str, *, words: int = 4, percent: int = 80
) -> DataFrame:
    """Assign each document the smallest id in its near-duplicate group."""
    docs_df = _read_texts(spark, data_dir)
    return near_duplicate_groups(docs_df, SimilarityConfig(words, percent))


def source_mix(
    spark: SparkSession, data_dir: str, *, share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Compute how many words each document contributes to a data mix weighted by ``SOURCE_WEIGHTS``."""
    docs_df = _read_texts(spark, data_dir)
    return (
        plan_mix(docs_df, SOURCE_WEIGHTS, [share], max_epochs=max_epochs)
        .decisions(cut=True)
        .drop("share")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours for ids divisible by ``query_every``."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings_df, k).search(
        embeddings_df.filter(col("vec_id") % query_every == 0)
    )


def main_texts(
    spark: SparkSession, data_dir: str, *, sample_pages: int = SAMPLE_PAGES
) -> DataFrame:
    """Extract each page's main text, using weights trained on sampled pages that have article markup."""
    pages_df = _read_texts(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(
        pages_df, train_token_weights(label_by_markup(pages_df, sample_pages))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Score every document by its similarity to the ``benchmark`` texts, and rank the sampled documents."""
    docs_df = _read_texts(spark, data_dir)
    model = fit_importance(
        docs_df,
        read_corpus_table(spark, data_dir, "benchmark"),
        HashedNgrams(longest, buckets),
    )
    return sample_documents(docs_df, model, percent, seed=seed)


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 64,
    k: int = 8,
    iterations: int = 10,
    seed: int = 3,
) -> DataFrame:
    """Cluster all embeddings, and return each one's cluster and squared distance along with the inertia values."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return cluster_embeddings(
        embeddings_df, dimensions, k, iterations=iterations, seed=seed
    ).with_summary()

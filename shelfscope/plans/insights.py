"""Jobs that generate market insights for apps and serve stored insights to the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, lit, size, when, xxhash64

from shelfscope.operators import insights, reports
from shelfscope.operators.catalog import (
    LISTING_ATTRIBUTES,
    build_catalog,
    top_apps,
    with_app_rank,
)
from shelfscope.operators.insights import APP_PROMPT
from shelfscope.operators.reply_cache import (
    ReplyCache,
    replies_until_published,
    request_key,
)
from shelfscope.operators.resumable import ROWS_PER_TASK, waves
from shelfscope.plans.catalog import read_catalog, read_listings
from shelfscope.plans.store import DEFAULT_CRAWL, archive_folder, populate_archive
from shelfscope.sources.json_files import (
    INSIGHT_FIELDS,
    insight_lines_scan,
    read_keyed_json,
)
from shelfscope.sources.lookup import DEFAULT_COUNTRY, Fetch
from shelfscope.sources.tables import read_written_lines, read_table
from shelfscope.storage.filesystem import join
from shelfscope.storage.lookup_tables import ROWS_PER_BUCKET, LookupTable, lookup_sink
from shelfscope.storage.scratch import checkpoint, materialize
from shelfscope.storage.sinks import (
    is_published,
    json_sink,
    keyed_json_sink,
    resolve_output_dir,
    table_sink,
    text_sink,
    filter_parse_errors,
)
from shelfscope.storage.tables import AppendTable
from shelfscope.text_models import ModelLoader, description_echo, rule_based_advisor

_KEYED_RECORD_COLUMNS = (
    "app",
    "app_rank",
    *LISTING_ATTRIBUTES,
    "insights",
    "confidence",
    "error",
)
_GENERATED_RECORD_SCHEMA = (
    "store string, app string, source_id bigint, insights array<string>, confidence double, error string, "
    "category string, rating double, reviews string, installs double, price double, request_key string, revision bigint"
)


def app_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog_path: str | None = None,
    template: str = APP_PROMPT,
) -> DataFrame:
    """Build the model prompt for every catalogue app by filling the ``{facts}`` placeholder in ``template``."""
    prompts = insights.with_app_prompt(
        read_catalog(spark, data_dir, catalog_path), template
    )
    return prompts.select("store", "app", "facts", "prompt")


def top_app_insights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalog_path: str | None = None,
    model: ModelLoader = rule_based_advisor,
    template: str = APP_PROMPT,
    k: int = 10,
) -> DataFrame:
    """Generate market insights with a text model for the top ``k`` catalogue apps.

    Publishes ``insights`` as one JSON object keyed by app name, which is the
    format that ``insight_records_load`` reads.
    """
    top_k = insights.one_per_name(
        top_apps(read_catalog(spark, data_dir, catalog_path), k)
    )
    records = checkpoint(
        insights.generate_app_insights(top_k, model, template).select(
            *_KEYED_RECORD_COLUMNS
        )
    )
    _publish_keyed(records, resolve_output_dir(spark, output_dir))
    return records.withColumn("insights", array_join("insights", "\n")).drop("error")


def _publish_keyed(records: DataFrame, output: str) -> None:
    keyed_json_sink(
        records, "app", "app_rank", join(output, "insights"), "insights.json"
    )


def fetched_app_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fetch: Fetch | None = None,
    country: str = DEFAULT_COUNTRY,
    crawl: str = DEFAULT_CRAWL,
    model: ModelLoader = description_echo,
    template: str = APP_PROMPT,
    k: int = 10,
) -> DataFrame:
    """Fetch the requested apps, rank them together with Play apps, and generate insights for the top ``k``.

    Archives the responses under ``raw`` as ``store_ingest`` does. Publishes the
    ranked ``catalog`` before the model is called, and then ``insights`` as ``top_app_insights`` does.
    """
    output = resolve_output_dir(spark, output_dir)
    archive_path = archive_folder(output, country, crawl)
    populate_archive(spark, archive_path, data_dir, fetch, country)
    ranked = with_app_rank(build_catalog(read_listings(spark, data_dir, archive_path)))
    ranked = table_sink(ranked, join(output, "catalog"))

    generated = insights.generate_app_insights(
        ranked.filter(col("app_rank") <= k), model, template
    )
    records = checkpoint(generated.select(*_KEYED_RECORD_COLUMNS))
    _publish_keyed(insights.one_per_name(records), output)
    failed = col("error").isNotNull().alias("failed")
    bullets = array_join("insights", "\n").alias("insights")
    with_insights = ranked.join(
        broadcast(records.select("app_rank", failed, bullets)), "app_rank", "left"
    )
    listing_columns = (
        "store",
        "app",
        "source_id",
        "app_id",
        "category",
        "rating",
        "installs",
        "price",
    )
    return with_insights.select(*listing_columns, "app_rank", "failed", "insights")


def catalog_insights_generate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalog_path: str | None = None,
    model: ModelLoader = description_echo,
    model_version: str | None = None,
    template: str = APP_PROMPT,
    retry_failed: bool = False,
    tasks: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Generate insights for the whole catalogue, isolating failures per app.

    Appends to ``records`` as JSON and returns the latest record for each app. Progress
    is committed after each batch of ``tasks`` tasks (default: one per core) with
    ``rows_per_task`` apps each. A rerun with the same ``output_dir`` processes
    only apps without a record for their current prompt and ``model_version``,
    plus failed apps if ``retry_failed`` is set.
    """
    records = AppendTable(
        spark,
        join(resolve_output_dir(spark, output_dir), "records"),
        _GENERATED_RECORD_SCHEMA,
        "json",
    )
    prompts = insights.with_app_prompt(
        read_catalog(spark, data_dir, catalog_path), template
    )
    apps = prompts.withColumn("request_key", request_key(model_version)).drop(
        "facts", "prompt"
    )
    completed = insights.latest_revisions(records.read()).filter(
        col("error").isNull() | lit(not retry_failed)
    )
    pending = apps.join(completed, ["store", "app", "request_key"], "left_anti")
    revision = lit(len(records.batches()))
    for batch in waves(pending, ["store", "app"], tasks, rows_per_task):
        records.append(
            insights.generate_app_insights(batch, model, template).withColumn(
                "revision", revision
            )
        )
    return insights.latest_revisions(records.read()).select(
        "store",
        "app",
        col("error").isNotNull().alias("failed"),
        size("insights").alias("bullet_count"),
        array_join("insights", "\n").alias("insights"),
        "confidence",
    )


def catalog_insight_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    records_path: str | None = None,
    model: ModelLoader = description_echo,
    k: int = 10,
) -> DataFrame:
    """Build ranked insight cards for the whole catalogue, each with its refresh reason, if any.

    Reads the ``records`` that ``catalog_insights_generate`` wrote to
    ``records_path``, or runs that job first if no path is given. Publishes a
    Markdown ``report`` of the top ``k`` apps, and ``problems``: missing files and corrupt records.
    """
    output = resolve_output_dir(spark, output_dir)
    if records_path is None:
        catalog_insights_generate(spark, data_dir, output, model=model)
        records_path = join(output, "records")
    parsed = insight_lines_scan(read_written_lines(spark, records_path))
    valid_records = filter_parse_errors(
        parsed, join(output, "problems"), "insight records or files", ["raw_record"]
    )
    records = insights.as_one_collection(insights.latest_revisions(valid_records))

    top_k = records.filter(col("app_rank") <= k).withColumn(
        "file_name", lit("whole catalogue")
    )
    text_sink(
        reports.render_top_apps_reports(reports.build_top_apps_entries(top_k)),
        "text",
        join(output, "report"),
    )
    queue = insights.refresh_queue(
        read_table(spark, data_dir, "play_listings"), records
    ).select("app", "reason")
    rank = col("app_rank").alias("dashboard_rank")
    reason = col("reason").alias("refresh_reason")
    return records.join(queue, "app", "left").select(
        "app", "store", rank, "category", *insights.card_texts(), reason
    )


def reply_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to nine cleaned bullets from each logged model reply."""
    return insights.extract_bullets(read_table(spark, data_dir, "model_replies"))


def reply_echo_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip echoed prompts from logged replies and flag calls that produced no output."""
    return insights.remove_echo(read_table(spark, data_dir, "model_replies"))


def reply_insight_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each app's insights from the log of model replies, without calling the model again."""
    return insights.recover_insights(read_table(spark, data_dir, "model_replies"))


def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_keyed_json(spark, data_dir, "insight_files")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.sanitize_insights(
        _scan(spark, data_dir).filter(col("problem").isNull())
    )


def insight_records_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load keyed insight files, normalizing categories, ratings, abbreviated counts and prices.

    Publishes ``problems``: corrupt files.
    """
    problems_path = join(resolve_output_dir(spark, output_dir), "problems")
    records = insights.sanitize_insights(
        filter_parse_errors(_scan(spark, data_dir), problems_path, "insight files")
    )
    return records.select(
        "file_id", "app", "record_no", *INSIGHT_FIELDS, "bullet_count"
    )


def app_insight_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    app: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Build a dashboard card from the latest insight record of every app, or only of ``app``.

    If ``index_path`` points to the output of ``app_card_index``, no insight files are read.
    """
    if index_path:
        index = LookupTable(spark, index_path)
        return index.read().drop("bucket") if app is None else index.get(app)
    records = _read_records(spark, data_dir)
    return insights.insight_cards(
        records if app is None else records.filter(col("app") == app)
    )


def app_card_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Hash-partition all dashboard cards by app name, so that a point lookup reads a single small bucket.

    Publishes ``cards`` and returns them, each with its ``bucket``.
    """
    path = join(resolve_output_dir(spark, output_dir), "cards")
    return lookup_sink(
        app_insight_cards(spark, data_dir), "app", path, rows_per_bucket
    ).read()


def top_apps_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    separate_files: bool = False,
) -> DataFrame:
    """Render a report of the top-rated apps in each insight file.

    Publishes ``reports`` as Markdown. Each output file holds multiple complete reports,
    unless ``separate_files`` is set to partition the output by ``file_id``.
    """
    entries = reports.build_top_apps_entries(
        checkpoint(reports.top_rated(_read_records(spark, data_dir), k))
    )
    path = join(resolve_output_dir(spark, output_dir), "reports")
    text_sink(
        reports.render_top_apps_reports(entries),
        "text",
        path,
        ["file_id"] if separate_files else [],
    )
    return entries.select(
        "file_id", "report_section", "app_rank", "line_no", "app", "report_line"
    )


def insight_refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Play apps whose insights are missing, failed or based on stale metrics."""
    return insights.refresh_queue(
        read_table(spark, data_dir, "play_listings"), _read_records(spark, data_dir)
    )


def catalog_insights_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    records_path: str | None = None,
    model: ModelLoader = description_echo,
    model_version: str | None = None,
    template: str = APP_PROMPT,
    tasks: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Regenerate the insights that are missing, failed or stale, and keep all others.

    Reads existing records from ``records_path``, falling back to the last run
    with this ``output_dir`` and then to the insight files. Publishes ``problems``
    (missing and corrupt records) and the merged ``records`` as JSON, which it reads
    back and returns. A failure overwrites only the affected app's record. Replies are
    cached in batches under ``replies``, so a restart does not request them again.
    """
    output = resolve_output_dir(spark, output_dir)
    path = join(output, "records")
    problems_path = join(output, "problems")
    if records_path or is_published(spark, path):
        lines = filter_parse_errors(
            _read_published_records(spark, records_path or path),
            problems_path,
            "records",
            ["raw_record"],
        )
        valid_records = lines.withColumn("file_id", xxhash64("file_name"))
    else:
        valid_records = filter_parse_errors(
            _scan(spark, data_dir), problems_path, "insight files"
        )
    existing = materialize(
        insights.sanitize_insights(
            insights.newest_records(valid_records), no_category=None
        )
    )

    listings = read_table(spark, data_dir, "play_listings")
    pending = insights.refresh_queue(
        listings, existing, "category", "reviews", "description"
    )
    cache = ReplyCache(
        replies_until_published(spark, output, "records"),
        model_version,
        tasks,
        rows_per_task,
    )
    queue = cache.store(pending, lambda apps: insights.with_app_prompt(apps, template))
    generated = insights.generate_app_insights(queue, model, template, cache)
    json_sink(insights.merge_records(existing, queue, generated), path)

    published = insights.sanitize_insights(_read_published_records(spark, path))
    reasons = queue.select("app", col("reason").alias("refresh_reason"))
    failed = when(col("refresh_reason").isNotNull(), col("error").isNotNull()).alias(
        "failed"
    )
    bullets = array_join("bullets", "\n").alias("insights")
    with_reasons = published.join(reasons, "app", "left")
    return with_reasons.select(
        "app", "refresh_reason", failed, *INSIGHT_FIELDS, "bullet_count", bullets
    )


def _read_published_records(spark: SparkSession, path: str) -> DataFrame:
    return insight_lines_scan(read_written_lines(spark, path, current_only=True))

"""Streaming jobs for campaign rows and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from shelfscope.fields import CAMPAIGN_DIMENSIONS, DERIVED_METRICS
from shelfscope.functions.numbers import null_to_zero
from shelfscope.functions.stats import total
from shelfscope.operators import balances, categories
from shelfscope.operators.campaigns import latest_reports, add_campaign_metrics
from shelfscope.operators.funnel import funnel_totals
from shelfscope.operators.scoring import group_stats, unpivot_scores, with_scores
from shelfscope.sources.workbooks import workbook_files, workbook_rows, workbook_scan
from shelfscope.storage.filesystem import join
from shelfscope.storage.scratch import checkpoint, materialize
from shelfscope.storage.sinks import resolve_output_dir
from shelfscope.storage.tables import AppendTable, UpsertTable, OverwriteTable
from shelfscope.streaming.runtime import (
    run_available_now,
    run_foreach_batch,
    upsert_aggregate,
    read_empty_uploads,
    read_stream,
)

_RANKING_SCHEMA = "seo_category string, category_rank bigint, row_count bigint, opportunity_score double, z double, confidence double"
_TOTALS_SCHEMA = (
    "seo_category string, campaign_count bigint, total_spend_usd double, total_revenue_usd double, "
    "opportunity_score double"
)
_LEDGER_SCHEMA = "file_id bigint, file_name string, load_status string, row_count bigint, total_spend_usd double"


def _read_metrics_stream(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    return add_campaign_metrics(read_stream(spark, data_dir, "campaigns", output_path))


def stream_campaign_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute derived metrics for incoming campaign rows and append each row to ``metrics`` exactly once."""
    output_path = resolve_output_dir(spark, output_dir)
    metrics_df = _read_metrics_stream(spark, data_dir, output_path).select(
        "row_id", *CAMPAIGN_DIMENSIONS, *DERIVED_METRICS
    )
    metrics_path = join(output_path, "metrics")
    run_available_now(
        metrics_df.writeStream.format("parquet").option("path", metrics_path),
        output_path,
    )
    return spark.read.schema(metrics_df.schema).parquet(metrics_path)


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily funnel totals per channel in ``days``, updating earlier days when late data arrives."""
    output_path = resolve_output_dir(spark, output_dir)
    metrics_df = _read_metrics_stream(spark, data_dir, output_path).withColumn(
        "report_date", to_date("reported_at")
    )
    keys = ["report_date", "channel"]
    return upsert_aggregate(
        funnel_totals(metrics_df.dropna(subset=keys), *keys), keys, output_path, "days"
    )


def stream_category_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the opportunity ``ranking``, with z-scores and confidence, as campaign rows arrive.

    The state is a few aggregates per category. Any row changes the baseline and
    therefore every score, so each micro-batch overwrites the whole ranking.
    """
    output_path = resolve_output_dir(spark, output_dir)
    ranking_table = OverwriteTable(spark, join(output_path, "ranking"), _RANKING_SCHEMA)
    agg_exprs = [
        count("*").alias("row_count"),
        total("opportunity_score").alias("opportunity_score"),
    ]
    stats_df = group_stats(
        _read_metrics_stream(spark, data_dir, output_path),
        "seo_category",
        ["opportunity_score"],
        agg_exprs,
    )

    def publish_ranking(batch_df: DataFrame, batch_name: str) -> None:
        scored_df = with_scores(checkpoint(batch_df), "seo_category")
        ranking_table.replace(
            unpivot_scores(categories.rank_categories(scored_df)), batch_name
        )

    run_foreach_batch(stats_df, output_path, publish_ranking, mode="complete")
    return ranking_table.read()


def stream_restated_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain category ``totals`` based on each campaign's latest report.

    A micro-batch retracts the stored reports of the campaigns it contains and
    adds the latest ones; other campaigns are not re-aggregated.
    """
    output_path = resolve_output_dir(spark, output_dir)
    reports_df = _read_metrics_stream(spark, data_dir, output_path).select(
        "campaign_id",
        "row_id",
        "reported_at",
        "seo_category",
        lit(1).alias("campaign_count"),
        col("spend_usd").alias("total_spend_usd"),
        col("revenue_usd").alias("total_revenue_usd"),
        "opportunity_score",
    )
    key = "seo_category"
    measures = [
        "campaign_count",
        "total_spend_usd",
        "total_revenue_usd",
        "opportunity_score",
    ]

    def build_entries(df: DataFrame, sign: int) -> DataFrame:
        return balances.to_ledger_entries(df.dropna(subset=key), key, measures, sign)

    campaigns_table = UpsertTable(
        spark,
        join(output_path, "campaigns"),
        reports_df.schema,
        latest_reports,
        sorted_by="campaign_id",
    )
    ledger_table = UpsertTable(
        spark,
        join(output_path, "ledger"),
        build_entries(reports_df, 1).schema,
        lambda df: balances.compact_entries(df, key),
    )
    totals_table = OverwriteTable(spark, join(output_path, "totals"), _TOTALS_SCHEMA)

    def update_totals(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = materialize(latest_reports(batch_df))
        previous_df = materialize(campaigns_table.read(batch_df.select("campaign_id")))
        latest_df = latest_reports(previous_df.unionByName(batch_df))
        # Write the ledger first: its entries depend on the state of the campaigns table before this batch.
        ledger_table.merge(
            build_entries(previous_df, -1).unionByName(build_entries(latest_df, 1)),
            batch_name,
        )
        campaigns_table.merge(batch_df, batch_name)
        totals_table.replace(
            balances.sum_measures_by_key(ledger_table.read(), key, measures), batch_name
        )

    run_foreach_batch(reports_df, output_path, update_totals)
    return totals_table.read()


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each uploaded workbook into ``campaigns`` exactly once, and return the ``ledger`` of load results.

    When the input is a directory of raw files, a file's id is a hash of its path.
    """
    output_path = resolve_output_dir(spark, output_dir)
    chunks_df = workbook_scan(
        read_stream(spark, data_dir, "campaign_workbooks", output_path)
    )
    campaigns_table = AppendTable(
        spark,
        join(output_path, "campaigns"),
        add_campaign_metrics(workbook_rows(chunks_df)).schema,
    )
    ledger_table = AppendTable(spark, join(output_path, "ledger"), _LEDGER_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = checkpoint(batch_df)
        appended_df = campaigns_table.append(
            add_campaign_metrics(workbook_rows(batch_df)), batch_name
        )
        file_stats_df = appended_df.groupBy("file_id").agg(
            count("*").alias("rows"), F.sum("spend_usd").alias("spend")
        )
        status = when(col("problem").isNotNull(), "unreadable").when(
            col("rows").isNull(), "empty"
        )
        entries_df = workbook_files(batch_df).join(file_stats_df, "file_id", "left")
        audit_cols = {
            "load_status": status.otherwise("loaded"),
            "row_count": null_to_zero(col("rows")),
            "total_spend_usd": null_to_zero(col("spend")),
        }
        ledger_table.append(entries_df.withColumns(audit_cols), batch_name)

    run_foreach_batch(chunks_df, output_path, load_batch)
    empty_uploads_df = read_empty_uploads(spark, data_dir, "campaign_workbooks")
    if empty_uploads_df is not None:
        unrecorded_df = materialize(
            empty_uploads_df.join(ledger_table.read(), "file_id", "left_anti")
        )
        if not unrecorded_df.isEmpty():
            load_batch(
                workbook_scan(unrecorded_df),
                f"empty_files_{len(ledger_table.batches())}",
            )
    return ledger_table.read()

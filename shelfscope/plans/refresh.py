"""Single entry point for the full batch pipeline, with support for resuming interrupted runs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfscope.plans.campaigns import campaign_metrics
from shelfscope.plans.catalog import catalog_report, unified_catalog
from shelfscope.plans.categories import (
    campaign_report,
    seo_category_insights,
    top_category_creatives,
)
from shelfscope.plans.insights import top_app_insights
from shelfscope.plans.listings import play_clean_strict, play_ingest_light
from shelfscope.plans.store import archive_folder, store_ingest
from shelfscope.sources.lookup import Fetch
from shelfscope.sources.tables import resolve_table_path
from shelfscope.storage import filesystem
from shelfscope.storage.commits import CommitFolder
from shelfscope.storage.filesystem import join
from shelfscope.storage.sinks import resolve_output_dir
from shelfscope.storage.tables import AppendTable
from shelfscope.text_models import ModelLoader, rule_based_advisor, template_copywriter

log = logging.getLogger(__name__)

INPUT_TABLES = ("play_listings", "store_requests", "campaigns")

_ROW_COUNT_SCHEMA = "output_name string, row_count bigint"


class _RefreshRun:
    """A single refresh run that records completed jobs and skips them on resume."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str, run_id: str):
        self._spark = spark
        self._data_dir = data_dir
        self._output = output
        self._id = run_id
        self.finished = AppendTable(
            spark, join(output, "runs", run_id), _ROW_COUNT_SCHEMA
        )

    def job(self, job: Callable[..., DataFrame], **job_kwargs) -> None:
        job_name = job.__name__
        if job_name in self.finished.batches():
            log.info("Skipping %s, which this run has finished", job_name)
            return
        result_df = job(
            self._spark, self._data_dir, join(self._output, job_name), **job_kwargs
        )
        commit_path = self._results(job).commit(result_df.write.parquet).path
        committed_df = self._spark.read.schema(result_df.schema).parquet(commit_path)
        self.finished.append(
            committed_df.agg(
                lit(job_name).alias("output_name"), count("*").alias("row_count")
            ),
            job_name,
        )

    def result(self, job: Callable[..., DataFrame]) -> DataFrame:
        return self._spark.read.parquet(self._results(job).current().path)

    def _results(self, job: Callable[..., DataFrame]) -> CommitFolder:
        return CommitFolder(self._spark, join(self._output, job.__name__, "result"))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    insight_model: ModelLoader = rule_based_advisor,
    creative_model: ModelLoader = template_copywriter,
    fetch: Fetch | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the ten main batch jobs, from raw inputs to reports, and return each job's row count.

    Each job writes its output files and ``result`` rows to its own directory.
    With ``fetch``, the catalog is built from newly fetched apps instead of logged
    responses. Jobs already completed under the same ``run_id`` are skipped. By
    default an interrupted run is resumed; a new run starts if the previous one
    completed or any input file has changed.
    """
    table_names = INPUT_TABLES if fetch else (*INPUT_TABLES, "store_responses")
    input_paths = [resolve_table_path(spark, data_dir, name) for name in table_names]
    output = resolve_output_dir(spark, output_dir)
    completed_runs = AppendTable(spark, join(output, "completed"), _ROW_COUNT_SCHEMA)
    run_id = (
        run_id
        or f"{len(completed_runs.batches()) + 1:06d}-{filesystem.fingerprint(spark, *input_paths)}"
    )
    run = _RefreshRun(spark, data_dir, output, run_id)
    catalog_path = join(output, unified_catalog.__name__, "catalog")

    run.job(play_ingest_light)
    run.job(play_clean_strict)
    run.job(store_ingest, fetch=fetch, crawl=run_id)
    run.job(
        unified_catalog,
        archive_path=fetch
        and archive_folder(join(output, store_ingest.__name__), crawl=run_id),
    )
    run.job(catalog_report, catalog_path=catalog_path)
    run.job(campaign_metrics)
    run.job(seo_category_insights)

    # Run text generation last so that a model failure does not block the analytics outputs.
    insights_df = run.result(seo_category_insights)
    run.job(top_app_insights, catalog_path=catalog_path, model=insight_model)
    run.job(top_category_creatives, insights=insights_df, model=creative_model)
    run.job(
        campaign_report,
        insights=insights_df,
        creatives=run.result(top_category_creatives),
    )
    return completed_runs.append(run.finished.read())

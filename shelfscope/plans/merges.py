"""Jobs that incrementally upsert batches into a stored table.

Merges are idempotent: the result does not depend on batch boundaries, batch
order or redelivered rows.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, to_date, to_json, xxhash64

from shelfscope.operators.campaigns import latest_reports, add_campaign_metrics
from shelfscope.operators.listings import to_sighting_records, merge_sightings
from shelfscope.sources.tables import SCHEMAS, has_own_row_ids, read_table
from shelfscope.storage.commits import CommitFolder
from shelfscope.storage.filesystem import join
from shelfscope.storage.sinks import resolve_output_dir
from shelfscope.storage.tables import AppendTable, UpsertTable

DEFAULT_BATCH_COUNT = 3

_ROWS_PER_DELIVERY = 10**12
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class StoredCampaigns:
    """Stores each campaign's latest report in ``campaigns``, and rows with a null id in ``unidentified``."""

    _SCHEMA = (
        "campaign_id string, row_id bigint, reported_at timestamp_ntz, channel string, seo_category string, "
        "spend_usd double, revenue_usd double, cac_usd double, roas double, opportunity_score double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.current = UpsertTable(
            spark, join(path, "campaigns"), self._SCHEMA, latest_reports
        )
        self.unidentified = UpsertTable(
            spark,
            join(path, "unidentified"),
            SCHEMAS["campaigns"],
            lambda df: df.dropDuplicates(["row_id"]),
        )

    def merge(self, campaigns: DataFrame, batch_id: str) -> None:
        """Upsert a batch of conformed campaign rows, identified by ``batch_id``."""
        self.unidentified.merge(campaigns.filter(col("campaign_id").isNull()), batch_id)
        self.current.merge(add_campaign_metrics(campaigns), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each campaign."""
        return self.current.read().drop("reported_at")


class StoredCatalog:
    """Stores each Play app's latest listing and scrape statistics in ``apps``, and logs processed rows in ``seen``."""

    _SCHEMA = (
        "app string, row_id bigint, category string, rating double, installs bigint, price double, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz, times_seen bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._apps = UpsertTable(
            spark, join(path, "apps"), self._SCHEMA, merge_sightings
        )
        self._seen = AppendTable(spark, join(path, "seen"), self._SCHEMA)

    def merge(self, listings: DataFrame, batch_id: str) -> None:
        """Upsert a batch of raw listings, identified by ``batch_id``.

        New rows are appended to a write-ahead log and merged from there, so the
        next merge recovers from a crash between the two steps.
        """
        min_row_id, max_row_id = listings.agg(F.min("row_id"), F.max("row_id")).first()
        # The range predicate lets the scan skip the log files of other batches.
        logged_rows = self._seen.read().filter(
            col("row_id").between(min_row_id, max_row_id)
        )
        self._seen.append(
            to_sighting_records(listings).join(logged_rows, "row_id", "left_anti"),
            batch_id,
        )
        merged_batch_ids = self._apps.batches()
        for logged_batch_id in self._seen.batches():
            if logged_batch_id not in merged_batch_ids:
                self._apps.merge(self._seen.read(logged_batch_id), logged_batch_id)

    def read(self) -> DataFrame:
        """Return one row per app."""
        return self._apps.read().withColumns(
            {name: to_date(name) for name in ("first_seen", "last_seen")}
        )


def _split_into_batches(
    spark: SparkSession, data_dir: str, table_name: str, output: str, num_batches: int
) -> Iterator[tuple[DataFrame, str]]:
    """Split an input table into up to ``num_batches`` consecutive ``row_id`` ranges, with content-based batch ids.

    CSV files without their own ids are numbered from 1 in every delivery, so
    their ids are offset past those of all earlier, distinct deliveries.
    """
    rows = read_table(spark, data_dir, table_name)
    hash_expr = F.hex(
        bit_xor(xxhash64(to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS)))
    )
    min_row_id, max_row_id, content_hash = rows.agg(
        F.min("row_id"), F.max("row_id"), hash_expr
    ).first()
    if min_row_id is None:
        return
    offset = 0
    if not has_own_row_ids(spark, data_dir, table_name):
        commit = CommitFolder(spark, join(output, "deliveries")).commit(
            lambda folder: None, content_hash
        )
        offset = (commit.number - 1) * _ROWS_PER_DELIVERY
    range_size = (max_row_id - min_row_id) // num_batches + 1
    for low in range(min_row_id, max_row_id + 1, range_size):
        high = min(low + range_size - 1, max_row_id)
        batch = rows.filter(col("row_id").between(low, high))
        yield batch.withColumn(
            "row_id", col("row_id") + offset
        ), f"rows_{low}_to_{high}_of_{content_hash}"


def campaign_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert each campaign's latest metrics into a stored table, handling restated and late-arriving rows."""
    output = resolve_output_dir(spark, output_dir)
    table = StoredCampaigns(spark, output)
    for batch, batch_id in _split_into_batches(
        spark, data_dir, "campaigns", output, batches
    ):
        table.merge(batch, batch_id)
    return table.read()


def catalog_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Incrementally merge each new scrape into the stored Play catalogue."""
    output = resolve_output_dir(spark, output_dir)
    table = StoredCatalog(spark, output)
    for batch, batch_id in _split_into_batches(
        spark, data_dir, "play_listings", output, batches
    ):
        table.merge(batch, batch_id)
    return table.read()

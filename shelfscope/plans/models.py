"""Jobs that fit a model, publish it as ``model`` and score every row with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from shelfscope.functions.numbers import number, valid_rating_or_null
from shelfscope.learning import supervised
from shelfscope.learning.segments import (
    SegmentModel,
    fit_segments,
    prepare_segment_features,
)
from shelfscope.operators.listings import first_listings
from shelfscope.operators.ranking import first_per_key
from shelfscope.plans.campaigns import read_metrics
from shelfscope.sources.tables import read_table
from shelfscope.storage.filesystem import join, list_names
from shelfscope.storage.scratch import checkpoint
from shelfscope.storage.sinks import (
    document_sink,
    resolve_output_dir,
    publish,
    get_published_path,
    summary_sink,
)


def load_model(spark: SparkSession, output_dir: str) -> supervised.Model:
    """Load the rating, revenue or category model published in ``output_dir``."""
    model_dir = get_published_path(spark, join(output_dir, "model"))
    return {
        name: spark.read.parquet(join(model_dir, name))
        for name in list_names(spark, model_dir)
    }


def _save_model(model: supervised.Model, model_dir: str) -> None:
    for name, table in model.items():
        table.write.parquet(join(model_dir, name))


def load_segments(spark: SparkSession, output_dir: str) -> SegmentModel:
    """Load the model that ``campaign_segments`` published in ``output_dir``."""
    return SegmentModel.from_json(
        spark.read.text(get_published_path(spark, join(output_dir, "model")))
        .first()
        .value
    )


def _train_and_score(
    task: supervised.SupervisedTask,
    df: DataFrame,
    key_column: str,
    output_dir: str | None,
) -> DataFrame:
    spark = df.sparkSession
    output = resolve_output_dir(spark, output_dir)
    examples = checkpoint(task.examples(df, key_column))
    model = task.fit(examples)
    publish(
        spark, join(output, "model"), lambda model_dir: _save_model(model, model_dir)
    )
    predictions = checkpoint(task.predict(model, examples))
    summary_sink(task.evaluate(predictions), join(output, "evaluation"))
    return predictions


def app_rating_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a rating for every Play app, so that unrated apps need not rank last.

    Also publishes ``evaluation``: the test error compared with a training-mean baseline.
    """
    apps = first_listings(read_table(spark, data_dir, "play_listings"))
    labelled = apps.withColumn("rating", valid_rating_or_null(number("rating")))
    return _train_and_score(supervised.RATING_TASK, labelled, "app", output_dir)


def campaign_revenue_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every campaign's revenue, so that missing values can be imputed.

    Also publishes ``evaluation``: the test error compared with a training-median baseline.
    """
    campaigns = read_table(spark, data_dir, "campaigns").dropna(subset="campaign_id")
    latest = first_per_key(campaigns, ["campaign_id"], [desc("row_id")]).withColumn(
        "revenue_usd", number("revenue_usd")
    )
    return _train_and_score(supervised.REVENUE_TASK, latest, "campaign_id", output_dir)


def app_category_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every Play app's category from its name and description, to impute missing or invalid ones.

    Also publishes ``evaluation``: the test accuracy compared with a majority-class baseline.
    """
    apps = first_listings(read_table(spark, data_dir, "play_listings"))
    # A numeric category indicates a malformed row whose values are shifted by one column.
    labelled = apps.withColumn(
        "category", when(number("category").isNull(), col("category"))
    )
    return _train_and_score(supervised.CATEGORY_TASK, labelled, "app", output_dir)


def campaign_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 5
) -> DataFrame:
    """Cluster campaign rows into segments with similar funnel behaviour and return on ad spend."""
    features = prepare_segment_features(read_metrics(spark, data_dir))
    model = fit_segments(features, k)
    path = join(resolve_output_dir(spark, output_dir), "model")
    document_sink(spark, model.to_json(), path, "segments.json")
    return model.assign(features)

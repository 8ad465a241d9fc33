"""Models that impute missing ratings, revenues and categories.

``RATING_TASK``, ``REVENUE_TASK`` and ``CATEGORY_TASK`` each define one learning task. To
score new rows with a saved model, call ``task.predict(model, task.with_inputs(df))``;
missing features and unseen categorical values are supported. A model is stored as a few
Spark tables, so it scales to every class, categorical value and word in the training set.
"""

import math
from abc import ABC, abstractmethod

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expm1,
    expr,
    inline,
    lit,
    log1p,
    min_by,
    percentile_approx,
    rint,
    signum,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscope.fields import FUNNEL_STAGES
from shelfscope.functions.arrays import array_literal
from shelfscope.functions.numbers import (
    MAX_RATING,
    MIN_RATING,
    strip_install_formatting,
    clamp,
    dollars,
    number,
    null_to_zero,
    size_mb,
)
from shelfscope.functions.text import words
from shelfscope.operators.joins import broadcast_if_small, salted_join
from shelfscope.operators.partitions import task_count
from shelfscope.operators.ranking import first_per_key
from shelfscope.storage.scratch import materialize

Model = dict[str, DataFrame]

TEST_SPLIT_MODULUS = 5

_INPUT_PREFIX = "input_"


def _filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(col("data_split") == split)


def _input_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(_INPUT_PREFIX)]


class SupervisedTask(ABC):
    """Base class for training a model of the ``target`` column and evaluating it with the metric ``measure``."""

    target: str
    measure: str

    @abstractmethod
    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the model's feature columns to raw rows."""

    @abstractmethod
    def fit(self, examples: DataFrame) -> Model:
        """Fit a model on the training split only."""

    @abstractmethod
    def _with_prediction(self, model: Model, features_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the predicted target."""

    @abstractmethod
    def _baseline(self, train_df: DataFrame) -> DataFrame:
        """Return the best constant prediction as a single-row, single-column DataFrame."""

    @abstractmethod
    def _quality(self, prediction: Column) -> Column:
        """Return an aggregate expression that computes the metric ``measure`` for ``prediction``."""

    def examples(self, df: DataFrame, key: str) -> DataFrame:
        """Return features, target and ``data_split``: 'unlabelled' for a null target, 'test' for every fifth id, else 'train'."""
        split = (
            when(col(self.target).isNull(), "unlabelled")
            .when(col("row_id") % TEST_SPLIT_MODULUS == 0, "test")
            .otherwise("train")
        )
        features_df = self.with_inputs(df)
        return features_df.select(
            key,
            "row_id",
            split.alias("data_split"),
            self.target,
            *_input_columns(features_df),
        )

    def predict(self, model: Model, features_df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``predicted_<target>``. ``row_id`` must be unique."""
        passthrough_cols = features_df.drop(*_input_columns(features_df)).columns
        prediction = col("prediction").alias(f"predicted_{self.target}")
        return self._with_prediction(model, features_df).select(
            *passthrough_cols, prediction
        )

    def evaluate(self, scored_df: DataFrame) -> DataFrame:
        """Return one row with the test metric of the model and of a baseline fitted on the training split."""
        baseline = self._baseline(_filter_split(scored_df, "train")).scalar()
        test_df = _filter_split(scored_df, "test").withColumn("baseline", baseline)
        return test_df.agg(
            lit(self.measure).alias("measure"),
            count("*").alias("test_rows"),
            self._quality(col(f"predicted_{self.target}")).alias("model"),
            self._quality(col("baseline")).alias("baseline"),
        )


class _RegressionTask(SupervisedTask):
    """Single-pass ridge regression on log-scaled features with null and zero indicators, plus categorical effects.

    ``labels`` names the categorical columns. The effect of each value is its mean residual, shrunk toward 0.
    """

    labels: tuple[str, ...]

    # Pseudo-count: each effect is estimated as if it had this many extra rows with a zero residual.
    _SHRINKAGE_ROWS = 10

    @abstractmethod
    def _amounts(self) -> dict[str, Column]:
        """Return the numeric features by name."""

    @abstractmethod
    def _label(self) -> Column:
        """Return the target transformed to the model's scale."""

    @abstractmethod
    def _prediction(self) -> Column:
        """Apply the inverse of the ``_label`` transform to ``prediction``."""

    def with_inputs(self, df: DataFrame) -> DataFrame:
        log_cols = {
            _INPUT_PREFIX + name: log1p(F.abs(value))
            for name, value in self._amounts().items()
        }
        numeric_features = [
            null_to_zero(value.cast("double"))
            for log in map(col, log_cols)
            for value in (log, log.isNull(), log == 0)
        ]
        inputs = {
            f"{_INPUT_PREFIX}number_{index}": value
            for index, value in enumerate(numeric_features)
        }
        inputs |= {_INPUT_PREFIX + name: xxhash64(name) for name in self.labels}
        return df.withColumns(log_cols).withColumns(inputs).drop(*log_cols)

    def fit(self, examples: DataFrame) -> Model:
        train_df = _filter_split(examples, "train").withColumn("label", self._label())
        numeric_cols = self._numbers(examples)
        coefficients = [0.0] * len(numeric_cols)
        intercept = 0.0
        if not train_df.isEmpty():
            assembled_df = VectorAssembler(
                inputCols=numeric_cols, outputCol="features"
            ).transform(train_df)
            ridge = LinearRegression(regParam=1e-3, solver="normal").fit(assembled_df)
            coefficients = ridge.coefficients.toArray().tolist()
            intercept = ridge.intercept
        linear_params = {
            "slopes": array_literal(coefficients, "double"),
            "intercept": lit(intercept),
        }
        model = {
            "line": train_df.sparkSession.range(0, 1, numPartitions=1)
            .withColumns(linear_params)
            .drop("id")
        }

        train_df = self._with_line(model, train_df)
        effect = F.sum(col("label") - col("prediction")) / (
            count("*") + self._SHRINKAGE_ROWS
        )
        for name in self.labels:
            effects = train_df.groupBy(_INPUT_PREFIX + name).agg(
                effect.alias("effect"), count("*").alias("train_rows")
            )
            model[name] = materialize(effects)
            train_df = self._with_effect(model, train_df, name)
        return model

    def _with_prediction(self, model: Model, features_df: DataFrame) -> DataFrame:
        df = self._with_line(model, features_df)
        for name in self.labels:
            df = self._with_effect(model, df, name)
        return df.withColumn("prediction", self._prediction())

    def _numbers(self, df: DataFrame) -> list[str]:
        return [
            name for name in df.columns if name.startswith(_INPUT_PREFIX + "number_")
        ]

    def _with_line(self, model: Model, df: DataFrame) -> DataFrame:
        coefficients, intercept = model["line"].first()
        terms = [
            f"{coef!r}D * {name}"
            for coef, name in zip(coefficients, self._numbers(df), strict=True)
        ]
        return df.withColumn("prediction", expr(" + ".join(terms)) + intercept)

    def _with_effect(self, model: Model, df: DataFrame, name: str) -> DataFrame:
        joined = salted_join(
            df,
            model[name],
            _INPUT_PREFIX + name,
            matches="train_rows",
            spread_by="row_id",
            how="left",
        )
        return joined.withColumn(
            "prediction", col("prediction") + null_to_zero(col("effect"))
        ).select(df.columns)


class _RatingTask(_RegressionTask):
    target, measure, labels = "rating", "rmse", ("category",)

    _MIDDLE = (MIN_RATING + MAX_RATING) / 2

    def _amounts(self) -> dict[str, Column]:
        return {
            "reviews": number("reviews"),
            "installs": number(strip_install_formatting("installs")),
            "size": size_mb("app_size"),
            "price": dollars("price"),
        }

    def _label(self) -> Column:
        return col(self.target) - self._MIDDLE

    def _prediction(self) -> Column:
        return clamp(col("prediction") + self._MIDDLE, MIN_RATING, MAX_RATING)

    def _baseline(self, train_df: DataFrame) -> DataFrame:
        return train_df.agg(avg(self.target))

    def _quality(self, prediction: Column) -> Column:
        return sqrt(avg((prediction - col(self.target)) ** 2))


class _RevenueTask(_RegressionTask):
    target, measure, labels = "revenue_usd", "mae", ("channel", "seo_category")

    # The largest argument for which exp stays finite, rounded down.
    _EXP_LIMIT = 700.0

    def _amounts(self) -> dict[str, Column]:
        features = {name: number(name) for name in ("spend_usd", *FUNNEL_STAGES)}
        # Halve each value before adding to avoid overflow.
        return features | {
            "purchases": features["first_purchase"] / 2
            + features["repeat_purchase"] / 2
        }

    def _label(self) -> Column:
        return signum(self.target) * log1p(F.abs(self.target))

    def _prediction(self) -> Column:
        return signum("prediction") * expm1(
            clamp(F.abs("prediction"), 0.0, self._EXP_LIMIT)
        )

    def _baseline(self, train_df: DataFrame) -> DataFrame:
        return train_df.agg(percentile_approx(self.target, 0.5))

    def _quality(self, prediction: Column) -> Column:
        return avg(F.abs(prediction - col(self.target)))


class _CategoryTask(SupervisedTask):
    """Naive Bayes classifier on the distinct words of the app name and description.

    Each class is smoothed toward the corpus-wide word frequencies. A word unseen
    in a class then affects its score only through a class-size penalty, so only
    the observed (word, class) pairs need to be stored. Text with no in-vocabulary
    words gets the majority class, or null if the training set is empty.
    """

    target, measure = "category", "accuracy"

    # Pseudo-count of words added to every class, distributed by corpus-wide frequency.
    _SMOOTHING_WORDS = 1_000
    _MOST_BROADCAST_ENTRIES = 200_000
    # A Spark task keeps one sum in memory for each (app, class) pair.
    _SUMS_PER_TASK = 400_000

    def with_inputs(self, df: DataFrame) -> DataFrame:
        word_hashes = transform(
            words("app", "description"), lambda word: xxhash64(word)
        )
        return df.withColumn(_INPUT_PREFIX + "words", array_distinct(word_hashes))

    def fit(self, examples: DataFrame) -> Model:
        train_df = _filter_split(examples, "train").withColumn(
            "class_id", xxhash64(self.target)
        )
        class_aggs = count("*").alias("train_rows"), F.sum(
            size(_INPUT_PREFIX + "words")
        ).alias("word_count")
        classes = materialize(
            train_df.groupBy("class_id", col(self.target).alias("class_name")).agg(
                *class_aggs
            )
        )
        counts = (
            train_df.select("class_id", explode(_INPUT_PREFIX + "words").alias("word"))
            .groupBy("word", "class_id")
            .count()
        )
        # The collected list is bounded: a word has at most one entry per class.
        entries = collect_list(struct("class_id", "count")).alias("entries")
        vocabulary = counts.groupBy("word").agg(F.sum("count").alias("uses"), entries)
        total_word_count = classes.agg(F.sum("word_count")).first()[0] or 1

        def compute_evidence(entry: Column) -> Column:
            pseudo_count = self._SMOOTHING_WORDS / total_word_count * col("uses")
            return struct(
                entry.class_id.alias("class_id"),
                log1p(entry["count"] / pseudo_count).alias("evidence"),
            )

        vocabulary = vocabulary.withColumn(
            "entries", transform("entries", compute_evidence)
        )
        return {"classes": classes, "words": materialize(vocabulary)}

    def _with_prediction(self, model: Model, features_df: DataFrame) -> DataFrame:
        # The words are partitioned by row_id, so summing an app's evidence per class needs no further shuffle.
        known_words = self._known_words(model, features_df)
        word_counts = known_words.groupBy("row_id").agg(count("*").alias("known_words"))
        scores = known_words.select("row_id", inline("entries")).groupBy(
            "row_id", "class_id"
        )
        scores = scores.agg(F.sum("evidence").alias("evidence")).join(
            broadcast_if_small(model["classes"]), "class_id"
        )

        size_penalty = col("known_words") * F.log(
            col("word_count") + self._SMOOTHING_WORDS
        )
        # Round so that floating-point summation order does not break ties.
        cost = rint((size_penalty - col("evidence") - F.log("train_rows")) * 1e6)
        top_classes = first_per_key(
            scores.join(word_counts, "row_id"), ["row_id"], [cost, "class_name"]
        )
        majority_class = (
            model["classes"]
            .agg(min_by("class_name", struct(-col("train_rows"), "class_name")))
            .scalar()
        )
        classified_df = features_df.join(
            top_classes.select("row_id", "class_name"), "row_id", "left"
        )
        return classified_df.withColumn(
            "prediction", coalesce("class_name", majority_class)
        )

    def _known_words(self, model: Model, features_df: DataFrame) -> DataFrame:
        """Return the ``entries`` of each row's in-vocabulary words, in bounded-size partitions by ``row_id``.

        The most frequent words have entries for nearly every class. These are broadcast-joined
        after the shuffle, which would otherwise carry a copy for every occurrence.
        """
        num_classes, num_train_rows = (
            model["classes"].agg(count("*"), F.sum("train_rows")).first()
        )
        num_train_entries = (
            model["words"].agg(F.sum(col("uses") * size("entries"))).first()[0]
        )
        sums_per_row = (
            min(num_classes, num_train_entries / num_train_rows)
            if num_train_entries
            else 0
        )
        num_partitions = max(
            task_count(features_df.sparkSession),
            math.ceil(features_df.count() * sums_per_row / self._SUMS_PER_TASK),
        )

        top_words = (
            model["words"]
            .orderBy(desc("uses"), "word")
            .limit(self._MOST_BROADCAST_ENTRIES // (num_classes or 1))
        )
        common_vocab = materialize(
            top_words.select("word", col("entries").alias("common_entries"))
        )
        common_words = broadcast(common_vocab.select("word"))
        tokens = features_df.select(
            "row_id", explode(_INPUT_PREFIX + "words").alias("word")
        )
        rare_tokens, rare_vocab = (
            df.join(common_words, "word", "anti") for df in (tokens, model["words"])
        )
        rare_matches = salted_join(
            rare_tokens, rare_vocab, "word", matches="uses", spread_by="row_id"
        ).drop("uses")
        known_tokens = rare_matches.unionByName(
            tokens.join(common_words, "word", "semi"), allowMissingColumns=True
        )
        partitioned_df = known_tokens.repartition(num_partitions, "row_id").join(
            broadcast(common_vocab), "word", "left"
        )
        return partitioned_df.select(
            "row_id", coalesce("entries", "common_entries").alias("entries")
        )

    def _baseline(self, train_df: DataFrame) -> DataFrame:
        return (
            train_df.groupBy(self.target)
            .count()
            .orderBy(desc("count"), self.target)
            .select(self.target)
            .limit(1)
        )

    def _quality(self, prediction: Column) -> Column:
        return avg((prediction == col(self.target)).cast("double"))


RATING_TASK = _RatingTask()
REVENUE_TASK = _RevenueTask()
CATEGORY_TASK = _CategoryTask()

"""Logistic regression models that score addresses or windows from 0 (human) to 1 (bot)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.stats import compute_window_counts
from botsieve.settings import DEFAULTS, Settings
from botsieve.workspace import materialize

BOT_THRESHOLD = 0.5

_PRIOR_WEIGHT = 0.01
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class BotModel:
    """A logistic regression on ``FEATURES``, which are SQL expressions over the input columns."""

    FEATURES: ClassVar[Sequence[str]]

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on examples with ``is_bot`` and ``weight`` columns.

        A weak prior of one bot and one human keeps the fit well defined when a class is missing.
        """
        features = ", ".join(f"double({feature})" for feature in cls.FEATURES)
        observed = examples.selectExpr(
            f"array({features}) AS features",
            "double(is_bot) AS label",
            "double(weight) AS weight",
        )
        prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            f"array_repeat(0D, {len(cls.FEATURES)}) AS features",
            "double(id) AS label",
            f"{_PRIOR_WEIGHT}D AS weight",
        )
        # Training scans the data dozens of times, so rebalance it into a few even partitions.
        train_df = materialize(
            observed.unionByName(prior).hint("rebalance")
        ).withColumn("features", array_to_vector(F.col("features")))
        estimator = LogisticRegression(
            family="binomial", weightCol="weight", regParam=1e-4, maxIter=40, tol=1e-4
        )
        return cls(estimator.fit(train_df))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``bot_score`` as a plain SQL expression, which also works on streaming DataFrames."""
        weights = self.regression.coefficients.toArray().tolist()
        terms = (
            f"{weight!r}D * ({feature})"
            for weight, feature in zip(weights, self.FEATURES, strict=True)
        )
        margin = " + ".join([f"{self.regression.intercept!r}D", *terms])
        return df.withColumn("bot_score", F.expr(f"1 / (1 + exp(-({margin})))"))


class AddressModel(BotModel):
    """Scores the profiles returned by ``build_address_profiles``.

    The click and distinct-category ratios are smoothed for addresses with few events. Their
    quadratic terms let the model separate the extreme values typical of click bots and crawlers.
    """

    FEATURES = (
        "ln(event_count)",
        "ln(peak_events)",
        "ln(event_count / active_windows)",
        "flagged_windows / active_windows",
        "(click_count + 1) / (event_count + 4)",
        "pow((click_count + 1) / (event_count + 4), 2)",
        "category_count / (event_count + 5)",
        "pow(category_count / (event_count + 5), 2)",
    )

    @classmethod
    def train(cls, profiles: DataFrame, labels: DataFrame) -> Self:
        """Fit on the addresses that ``split_labels`` assigned to the training set."""
        examples = profiles.join(labels.filter("label_use = 'train'"), "ip")
        return cls.fit(examples.withColumn("weight", F.lit(1)))


class WindowModel(BotModel):
    """Scores a single window from its event, click and category counts."""

    FEATURES = (
        "ln(event_count)",
        "ln(1 + click_count)",
        "ln(1 + event_count - click_count)",
        "ln(1 + category_count)",
        "1 / event_count",
        "click_count / event_count",
        "category_count / event_count",
    )

    @classmethod
    def train(
        cls, events: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
    ) -> Self:
        """Fit on training-set windows, aggregating identical windows into one weighted row."""
        examples = (
            compute_window_counts(events, settings.window_seconds)
            .join(labels.filter("label_use = 'train'"), "ip")
            .groupBy("event_count", "click_count", "category_count", "is_bot")
            .agg(F.count("*").alias("weight"))
        )
        return cls.fit(examples)


def score_addresses(
    model: AddressModel, profiles: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add a score and prediction to each address, plus its label and ``label_use`` if labelled."""
    return (
        model.score(profiles)
        .withColumn("predicted_bot", F.col("bot_score") >= BOT_THRESHOLD)
        .join(labels, "ip", "left")
        .fillna("unlabelled", "label_use")
    )


def evaluate_on_test_set(predictions: DataFrame) -> DataFrame:
    """Return a single row with ROC AUC, precision and recall on the test set.

    Scores are grouped into fixed-width bins, so the ROC curve only requires sorting the bins.
    """
    score_bins = (
        predictions.filter("label_use = 'test'")
        .groupBy(
            F.floor(F.col("bot_score") * _SCORE_STEPS).alias("step"), "predicted_bot"
        )
        .agg(
            F.expr("count_if(is_bot) AS bots"), F.expr("count_if(NOT is_bot) AS people")
        )
    )
    negatives_below = F.sum("people").over(Window.orderBy("step")) - F.col("people") / 2
    return score_bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(bots), 0) AS test_bots",
        "coalesce(sum(people), 0) AS test_people",
        "try_divide(sum(bots * outranked), double(sum(bots)) * sum(people)) AS area_under_roc",
        """try_divide(sum(if(predicted_bot, bots, 0)), sum(if(predicted_bot, bots + people, 0)))
           AS precision_rate""",
        "try_divide(sum(if(predicted_bot, bots, 0)), sum(bots)) AS recall_rate",
    )


def train_address_model(
    profiles: DataFrame, labels: DataFrame, path: str
) -> AddressModel:
    """Train a model and save it (``model``) and its test metrics (``quality``) to a new path."""
    model = AddressModel.train(profiles, labels)
    model.save(f"{path}/model")
    evaluate_on_test_set(score_addresses(model, profiles, labels)).write.json(
        f"{path}/quality"
    )
    return model

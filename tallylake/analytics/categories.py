"""Spending category classifier trained on hand-labelled transactions, using only pseudonymised silver data.

The model is naive Bayes over a few coarse features, weighted by the counterparty's label history. All counts are
stored in DataFrames, so it scales to any number of categories and merchants.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    dayofmonth,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    signum,
    struct,
    when,
    zeroifnull,
)

from tallylake.functions.dates import local_hour
from tallylake.operators.dedup import TRANSACTION_KEY
from tallylake.operators.skew import lookup
from tallylake.session import run_concurrently
from tallylake.sources.scratch import materialize

MODEL_INPUT_COLUMNS = (
    "transactionId",
    "day",
    "occurredAt",
    "amountCents",
    "transactionType",
    "counterpartyIban",
)

_SMOOTHING = 0.05
# Bias feature present in every transaction. Its weight is the category's prior.
_ANY = "any"


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return the transactions whose labellers all assigned the same category."""
    return (
        labels.groupBy(*TRANSACTION_KEY)
        .agg(F.min("category").alias("category"), F.max("category").alias("other"))
        .filter(col("category") == col("other"))
        .drop("other")
    )


@dataclass(frozen=True)
class CategoryModel:
    """``traits`` has a log ``weight`` per feature and category, ``counterparties`` a ``lift`` per IBAN and category."""

    traits: DataFrame
    counterparties: DataFrame

    @classmethod
    def fit(cls, transactions: DataFrame, labels: DataFrame) -> "CategoryModel":
        labelled = transactions.select(
            *TRANSACTION_KEY, "counterpartyIban", _feature_array()
        ).join(get_unanimous_labels(labels), TRANSACTION_KEY)
        examples = materialize(labelled.drop(*TRANSACTION_KEY))
        counts = materialize(
            examples.withColumn("trait", explode("profile"))
            .groupBy("trait", "category")
            .count()
        )
        class_sizes = counts.filter(col("trait") == _ANY).select(
            "category", col("count").alias("size")
        )
        num_examples = examples.count()
        num_features = counts.select("trait").distinct().count()

        # Unseen (feature, category) pairs have no row, so the prior includes their log probability and each row
        # stores its gain over that baseline.
        unseen_log_prob = log(_SMOOTHING / (col("size") + _SMOOTHING * num_features))
        prior = log("size") + len(_feature_columns()) * unseen_log_prob
        gain = log1p(col("count") / _SMOOTHING)
        weight = when(col("trait") == _ANY, prior).otherwise(gain).alias("weight")
        # Each counterparty has one pseudo-count, split by overall category frequency, so an unseen one has no effect.
        lift = (col("count") / col("size") * num_examples).alias("lift")
        label_counts = (
            examples.dropna(subset="counterpartyIban")
            .groupBy("counterpartyIban", "category")
            .count()
        )
        weights = lookup(counts, class_sizes, ["category"]).select(
            "trait", "category", weight
        )
        lifts = lookup(label_counts, class_sizes, ["category"], like=examples).select(
            "counterpartyIban", "category", lift
        )
        return cls(
            *run_concurrently(
                labels.sparkSession,
                lambda: materialize(weights),
                lambda: materialize(lifts),
            )
        )

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Return each transaction's ``day``, most likely ``category`` and its probability (null if untrained)."""
        features = transactions.select(
            *TRANSACTION_KEY, "day", "counterpartyIban", _feature_array()
        )
        input_keys = ["profile", "counterpartyIban"]
        inputs = materialize(features.select(*input_keys).distinct())
        probs = materialize(self._chances(inputs.select("profile").distinct()))
        with_lift = lookup(
            inputs.join(self.counterparties, "counterpartyIban"),
            probs,
            ["profile", "category"],
            "inner",
        )

        boost = col("chance") * col("lift")
        boosted_best = with_lift.groupBy(*input_keys).agg(
            _argmax_category(col("chance") + boost).alias("voted"),
            F.sum(boost).alias("extra"),
        )
        base_best = probs.groupBy("profile").agg(
            _argmax_category(col("chance")).alias("plain")
        )
        best = greatest("plain", "voted")
        confidence = least(
            best["odds"] / (1 + zeroifnull("extra")), when(best.isNotNull(), 1.0)
        )
        scored = lookup(
            lookup(features, materialize(boosted_best), input_keys),
            base_best,
            ["profile"],
            like=features,
        )
        return scored.select(
            *TRANSACTION_KEY,
            "day",
            best["category"].alias("category"),
            confidence.alias("confidence")
        )

    def _chances(self, profiles: DataFrame) -> DataFrame:
        """Compute each category's probability (``chance``) from the features alone.

        The number of distinct feature profiles stays small regardless of the number of transactions.
        """
        weights = profiles.withColumn("trait", explode("profile")).join(
            self.traits, "trait"
        )
        scores = weights.groupBy("profile", "category").agg(
            F.sum("weight").alias("score")
        )
        profile_window = Window.partitionBy("profile")
        odds = scores.withColumn(
            "odds", exp(col("score") - F.max("score").over(profile_window))
        )
        return odds.select(
            "profile",
            "category",
            (col("odds") / F.sum("odds").over(profile_window)).alias("chance"),
        )


def _argmax_category(score: Column) -> Column:
    return F.max(struct(score.alias("odds"), "category"))


def _feature_columns() -> dict[str, Column]:
    amount = col("amountCents").cast("double")
    return {
        "type": col("transactionType"),
        "size": signum(amount) * ceil(2 * log2(F.abs(amount) + 1)),
        "hour": floor(local_hour("occurredAt") / 3),
        "weekOfMonth": ceil(dayofmonth("day") / 7),
    }


def _feature_array() -> Column:
    features = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in _feature_columns().items()
    )
    return array(lit(_ANY), *features).alias("profile")

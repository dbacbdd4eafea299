"""Anomaly scoring of new transactions against each account's historical behaviour.

Amount, time of day and counterparty each contribute a surprisal in nats, and the score is their sum. The statistics
are plain sums, which allows map-side aggregation. They are smoothed with a prior of a few pseudo-transactions from
the average account, which keeps scores stable for accounts with little or no history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    struct,
    when,
)

from tallylake.functions.dates import local_hour
from tallylake.functions.text import is_non_empty
from tallylake.operators.skew import lookup
from tallylake.sources.scratch import materialize

BEHAVIOR_INPUT_COLUMNS = (
    "transactionId",
    "accountId",
    "day",
    "occurredAt",
    "amountCents",
    "counterpartyIban",
)

_PRIOR_TRANSACTIONS = 5
_HOURS_PER_BUCKET = 3
_HOUR_BUCKETS = range(24 // _HOURS_PER_BUCKET)
_DIRECTIONS = {"debit": -1, "credit": 1}
# Log amounts are modelled with Student's t, with a variance floor for accounts that always pay the same amount.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.05


@dataclass(frozen=True)
class Habits:
    """Behavioural baseline: per-account sums, transaction counts per account and counterparty, and global totals."""

    accounts: DataFrame
    visits: DataFrame
    overall: dict[str, float]

    @classmethod
    def learn(cls, history: DataFrame) -> "Habits":
        aggs = {
            f"shift{bucket}": count_if(col("shift") == bucket)
            for bucket in _HOUR_BUCKETS
        }
        for direction, sign in _DIRECTIONS.items():
            log_amount = when(col("sign") == sign, col("size"))
            aggs[f"{direction}s"] = F.count(log_amount)
            aggs[f"{direction}Sum"] = F.sum(log_amount)
            aggs[f"{direction}Squares"] = F.sum(log_amount**2)
        pair_stats = materialize(
            _add_features(history)
            .groupBy("accountId", "counterparty")
            .agg(
                F.count("counterparty").alias("visits"),
                *(expr.alias(name) for name, expr in aggs.items()),
            )
        )
        account_stats = materialize(
            pair_stats.groupBy("accountId").agg(
                F.count("counterparty").alias("counterparties"),
                F.sum("visits").alias("allVisits"),
                *(F.sum(name).alias(name) for name in aggs),
            )
        )
        totals = (
            account_stats.agg(
                *(F.sum(name).alias(name) for name in account_stats.columns[1:])
            )
            .first()
            .asDict()
        )
        pair_counts = pair_stats.select("accountId", "counterparty", "visits").dropna()
        return cls(
            account_stats,
            pair_counts,
            {name: value or 0 for name, value in totals.items()},
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Score each transaction that has an account: three components, their sum and the largest as ``reason``."""
        features = _add_features(transactions)
        with_pair_counts = lookup(features, self.visits, ["accountId", "counterparty"])
        enriched = lookup(with_pair_counts, self.accounts, ["accountId"], like=features)
        components = {
            "amount": self._amount(),
            "hour": self._hour(),
            "counterparty": self._counterparty(),
        }
        scores = {name: col(f"{name}Score") for name in components}
        largest = greatest(
            *(
                struct(scores[name].alias("score"), lit(name).alias("name"))
                for name in scores
            )
        )
        return (
            enriched.fillna(0, ["visits", *self.overall])
            .select(
                "transactionId",
                "accountId",
                "day",
                "amountCents",
                *(
                    coalesce(expr, lit(0.0)).alias(f"{name}Score")
                    for name, expr in components.items()
                ),
            )
            .withColumns(
                {
                    "score": sum(scores.values()),
                    "reason": when(largest["score"] > 0, largest["name"]),
                }
            )
        )

    def _amount(self) -> Column:
        def surprisal(direction: str) -> Column:
            def moment(stat: str) -> Column:
                prior_mean = self.overall[f"{direction}{stat}"] / max(
                    self.overall[f"{direction}s"], 1
                )
                return _smoothed_mean(
                    col(f"{direction}{stat}"), col(f"{direction}s"), prior_mean
                )

            variance = greatest(
                moment("Squares") - moment("Sum") ** 2, lit(_MIN_VARIANCE)
            )
            z_squared = (col("size") - moment("Sum")) ** 2 / variance
            amount_score = (
                (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / _DEGREES_OF_FREEDOM)
            )
            return when(col("sign") == _DIRECTIONS[direction], amount_score)

        return coalesce(
            *(surprisal(name) for name in _DIRECTIONS if self.overall[f"{name}s"]),
            lit(0.0),
        )

    def _hour(self) -> Column:
        """Return the log frequency ratio of the account's most common hour bucket to the transaction's bucket."""
        total = sum(self.overall[f"shift{bucket}"] + 1 for bucket in _HOUR_BUCKETS)
        weights = array(
            *(
                col(f"shift{b}")
                + _PRIOR_TRANSACTIONS * (self.overall[f"shift{b}"] + 1) / total
                for b in _HOUR_BUCKETS
            )
        )
        return log(array_max(weights) / get(weights, col("shift")))

    def _counterparty(self) -> Column:
        """Return the account's new-counterparty surprisal, discounted by past transactions with this counterparty."""
        prior_rate = (self.overall["counterparties"] + 1) / (
            self.overall["allVisits"] + 1
        )
        novelty = -log(
            _smoothed_mean(col("counterparties"), col("allVisits"), prior_rate)
        )
        return when(
            col("counterparty").isNotNull(), F.abs(novelty) / (1 + col("visits"))
        )


def _smoothed_mean(total: Column, count: Column, prior_mean: float) -> Column:
    return (total + _PRIOR_TRANSACTIONS * prior_mean) / (count + _PRIOR_TRANSACTIONS)


def _add_features(transactions: DataFrame) -> DataFrame:
    amount = col("amountCents").cast("double")
    return transactions.filter(is_non_empty("accountId")).withColumns(
        {
            "sign": signum(amount),
            "size": log1p(F.abs(amount)),
            "shift": floor(local_hour("occurredAt") / _HOURS_PER_BUCKET).cast("int"),
            "counterparty": when(
                is_non_empty("counterpartyIban"), col("counterpartyIban")
            ),
        }
    )

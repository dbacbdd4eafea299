"""Account segmentation by transaction type distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from tallylake.functions.text import is_non_empty
from tallylake.session import run_concurrently
from tallylake.sources.scratch import materialize

SHARE_COLUMN_TYPES = {
    "paymentShare": "PAYMENT",
    "debitCardShare": "DEBITCARD",
    "creditCardShare": "CREDITCARD",
    "cashShare": "CASH",
    "transferShare": "TRANSFER",
}


def compute_type_shares(
    transactions: DataFrame, min_transactions: int = 20
) -> DataFrame:
    """Compute the share of each main transaction type for accounts with at least ``min_transactions`` transactions."""
    tx_type = col("transactionType")
    shares = [
        (count_if(tx_type == value) / count("*")).alias(name)
        for name, value in SHARE_COLUMN_TYPES.items()
    ]
    return (
        transactions.filter(is_non_empty("accountId"))
        .groupBy("accountId")
        .agg(count("*").alias("txCount"), *shares)
        .filter(col("txCount") >= min_transactions)
    )


def segment_accounts(
    type_shares: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a k-means ``segment`` to each account, using the seeded run with the lowest training cost."""
    features = materialize(type_shares).withColumn(
        "features", array_to_vector(array(*SHARE_COLUMN_TYPES))
    )
    if features.isEmpty():
        return features.select(*type_shares.columns, lit(0).alias("segment"))

    def fit(seed: int):
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, tol=1e-3, solver="row", predictionCol="segment"
        ).fit(features)

    models = run_concurrently(
        type_shares.sparkSession,
        *(lambda seed=seed: fit(seed) for seed in range(num_runs))
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )

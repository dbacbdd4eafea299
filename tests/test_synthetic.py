"""Tests for the synthetic transaction generator."""

from datetime import date

import pytest

from tallylake.schemas import TRANSACTION_SCHEMA
from tallylake.sources.synthetic import CATEGORIES, generate_transactions
from tests.support import settings, values

AS_OF = date(2024, 12, 31)


def test_generated_transactions_match_configured_distribution(spark):
    generated_df = generate_transactions(spark, 20_000, AS_OF)
    pdf = generated_df.toPandas()
    assert generated_df.schema.simpleString() == TRANSACTION_SCHEMA.simpleString()
    assert pdf["transactionId"].is_unique
    assert (
        pdf["customerId"].nunique() == 2000
        and 3900 < pdf["accountId"].nunique() <= 4000
    )
    assert (pdf["occurredAt"].min()[:10], pdf["occurredAt"].max()[:10]) == (
        "2024-01-01",
        "2024-12-31",
    )
    assert pdf["bankReference"].notna().mean() == pytest.approx(0.3, abs=0.015)
    for category in CATEGORIES.values():
        cents = pdf["amountCents"][pdf["description"].isin(category.descriptions)] * (
            1 if category.credit else -1
        )
        assert 100 * len(cents) / len(pdf) == pytest.approx(category.percent, abs=1.5)
        assert cents.between(category.min_cents, category.max_cents).all()


def test_output_depends_on_seed_but_not_partitioning(spark):
    rows = values(generate_transactions(spark, 200, AS_OF, seed=1))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 13}):
        assert values(generate_transactions(spark, 200, AS_OF, seed=1)) == rows
    assert values(generate_transactions(spark, 200, AS_OF, seed=2)) != rows

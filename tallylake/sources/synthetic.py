"""Synthetic bank transactions for load tests and demos.

Every value is derived from a hash of the seed and the row id, so the data is deterministic regardless of parallelism
or task retries.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    lit,
    pmod,
    size,
    struct,
    timestamp_seconds,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from tallylake.functions.dates import SECONDS_PER_DAY, format_utc_timestamp
from tallylake.functions.text import deterministic_uuid
from tallylake.schemas import TRANSACTION_SCHEMA


@dataclass(frozen=True)
class Category:
    percent: int
    min_cents: int
    max_cents: int
    descriptions: tuple[str, ...]
    counterparties: tuple[str, ...]
    credit: bool = False


# Each category's share of the transactions and its amount range. All names are fictional.
CATEGORIES = {
    "groceries": Category(
        25,
        500,
        15_000,
        ("weekly shop", "bread and milk"),
        ("Fennel Foods", "Barrow & Basket"),
    ),
    "dining": Category(
        20,
        800,
        8_000,
        ("table for two", "soup to go"),
        ("Ladle House", "Third Oven Pizzeria"),
    ),
    "utilities": Category(
        10,
        4_000,
        18_000,
        ("power", "water", "broadband"),
        ("Weir Power", "Copperline Net"),
    ),
    "transport": Category(
        15, 250, 12_000, ("tram pass", "cab ride"), ("Loopline Transit", "Heron Cabs")
    ),
    "subscriptions": Category(
        10, 800, 1_999, ("film plan", "cloud storage"), ("Reelhouse", "Attic Cloud")
    ),
    "shopping": Category(
        10,
        1_500,
        50_000,
        ("winter coat", "desk lamp"),
        ("Thimble Outfitters", "Gadget Wharf"),
    ),
    "salary": Category(
        5, 150_000, 600_000, ("wages",), ("Millrace Works",), credit=True
    ),
    "rent": Category(
        5, 60_000, 200_000, ("flat rental",), ("Gable Lettings", "Keystone Homes")
    ),
}
BANKS = tuple(
    f"TEST{country}2{branch}" for country in ("DE", "NL", "FR") for branch in "ABCD"
)

TRANSACTIONS_PER_CUSTOMER = 10
ACCOUNTS_PER_CUSTOMER = 2
MAX_AGE_DAYS = 365
MAX_BALANCE_CENTS = 500_000
PERCENT_WITH_BANK_REFERENCE = 30
MAX_REQUESTS_PER_SEED = 10**12


def generate_transactions(
    spark: SparkSession, count: int, as_of: date, seed: int = 0
) -> DataFrame:
    """Generate ``count`` settled euro transactions that occurred in the year up to ``as_of``."""
    return _with_synthetic_fields(
        spark.range(count), col("id"), lit(as_of), count, seed
    ).drop("id")


def generate_payloads(
    spark: SparkSession, count: int, as_of: date, seed: int = 0
) -> DataFrame:
    """Generate the same transactions as webhook calls received at the end of ``as_of``. Request ids differ per seed."""
    return _with_synthetic_fields(
        spark.range(count), col("id"), lit(as_of), count, seed
    ).select(
        (col("id") + seed * MAX_REQUESTS_PER_SEED).alias("requestId"),
        timestamp_seconds(
            (unix_date(lit(as_of)).cast("bigint") + 1) * SECONDS_PER_DAY
        ).alias("receivedAt"),
        to_json(struct(*TRANSACTION_SCHEMA.names), {"ignoreNullFields": "false"}).alias(
            "body"
        ),
    )


def _with_synthetic_fields(
    df: DataFrame, row_id: Column, as_of: Column, count: int, seed: int
) -> DataFrame:
    def sample_int(salt: str, upper_bound: Column | int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), row_id), lit(upper_bound))

    def sample_from(salt: str, options: Column) -> Column:
        return get(options, sample_int(salt, size(options)).cast("int"))

    def make_uuid(salt: str) -> Column:
        return deterministic_uuid(lit(seed), lit(salt), row_id)

    def get_category_attr(attribute: str) -> Column:
        values = [getattr(category, attribute) for category in CATEGORIES.values()]
        return get(
            lit([list(v) if isinstance(v, tuple) else v for v in values]),
            col("_category"),
        )

    weighted_indices = [
        index
        for index, category in enumerate(CATEGORIES.values())
        for _ in range(category.percent)
    ]
    num_customers = max(count // TRANSACTIONS_PER_CUSTOMER, 1)
    cents = get_category_attr("min_cents") + sample_int(
        "cents", get_category_attr("max_cents") - get_category_attr("min_cents") + 1
    )
    epoch_seconds = (
        unix_date(as_of) - sample_int("age", MAX_AGE_DAYS + 1)
    ) * SECONDS_PER_DAY + sample_int("time", SECONDS_PER_DAY)
    occurred_at = format_utc_timestamp(
        timestamp_seconds(epoch_seconds), milliseconds=False
    )
    fields = {
        "transactionId": make_uuid("transaction"),
        "accountId": format_string(
            "acc_%04d", sample_int("account", num_customers * ACCOUNTS_PER_CUSTOMER) + 1
        ),
        "customerId": format_string(
            "cus_%04d", sample_int("customer", num_customers) + 1
        ),
        "occurredAt": occurred_at,
        "settledAt": occurred_at,
        "amountCents": when(get_category_attr("credit"), cents).otherwise(-cents),
        "currency": lit("EUR"),
        "balanceAfterCents": sample_int("balance", MAX_BALANCE_CENTS + 1),
        "balanceCurrency": lit("EUR"),
        "description": sample_from("description", get_category_attr("descriptions")),
        "transactionType": when(get_category_attr("credit"), "TRANSFER").otherwise(
            "PAYMENT"
        ),
        "status": lit("settled"),
        "accountBic": sample_from("own bank", lit(list(BANKS))),
        "counterpartyName": sample_from(
            "counterparty", get_category_attr("counterparties")
        ),
        "counterpartyIban": format_string(
            "DE%010d%010d", sample_int("iban 1", 10**10), sample_int("iban 2", 10**10)
        ),
        "counterpartyBic": sample_from("other bank", lit(list(BANKS))),
        "bankReference": when(
            sample_int("has bankReference", 100) < PERCENT_WITH_BANK_REFERENCE,
            make_uuid("bankReference"),
        ),
        "eventId": make_uuid("event"),
        "isInternal": lit(False),
    }
    return df.withColumn(
        "_category", sample_from("category", lit(weighted_indices))
    ).select(
        *df.columns, *(fields[name].alias(name) for name in TRANSACTION_SCHEMA.names)
    )

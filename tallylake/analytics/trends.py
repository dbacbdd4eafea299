"""Business views not covered by the three gold tables. Input transactions must have the event date in ``day``.

Rows are pre-aggregated by day or month before windowing, so window size scales with date range, not data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    month,
    row_number,
    trunc,
    unix_date,
    when,
    year,
)

from tallylake.functions.dates import format_month
from tallylake.functions.hashing import HashKey
from tallylake.functions.text import is_non_empty
from tallylake.operators.gold import measures
from tallylake.operators.pseudonymize import hash_fields


def top_spenders_per_day(
    transactions: DataFrame, key: HashKey, top_n: int = 10
) -> DataFrame:
    """Return each day's top accounts by debit amount, pseudonymised, with their share of the day's total debits."""
    debits = (
        transactions.filter((col("amountCents") < 0) & is_non_empty("accountId"))
        .groupBy("day", "accountId")
        .agg(*measures("debitCents"))
    )
    day_totals = debits.groupBy("day").agg(F.sum("debitCents").alias("dayCents"))
    # Filtering on the rank lets each map task shuffle only its local top N, so no task gets all of a day's accounts.
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("debitCents"), "accountId")
    )
    return (
        hash_fields(debits, ["accountId"], key)
        .withColumn("position", rank)
        .filter(col("position") <= top_n)
        .join(day_totals, "day")
        .withColumn("dayShare", col("debitCents") / col("dayCents"))
        .select("day", "position", "accountId", "debitCents", "dayShare")
    )


def rolling_net_flow(daily_net_flow: DataFrame) -> DataFrame:
    """Return gold's daily net flow with each account's trailing 7-day, trailing 30-day and running totals."""
    by_day = Window.partitionBy("accountId").orderBy("dayNo")

    def rolling_sum(start_offset: int) -> Column:
        return F.sum("netCents").over(
            by_day.rangeBetween(start_offset, Window.currentRow)
        )

    return daily_net_flow.withColumns(
        {"dayNo": unix_date("day"), "netCents": coalesce("netCents", lit(0))}
    ).select(
        "accountId",
        "day",
        "netCents",
        rolling_sum(-6).alias("net7Cents"),
        rolling_sum(-29).alias("net30Cents"),
        rolling_sum(Window.unboundedPreceding).alias("runningCents"),
    )


def monthly_volume_rollup(transactions: DataFrame) -> DataFrame:
    """Aggregate volume per currency at four grains: by month and type, by month, by type, and in total."""
    by_month = grouping("month") == 0
    by_type = grouping("transactionType") == 0
    grain = (
        when(by_month & by_type, "month_type")
        .when(by_month, "month")
        .when(by_type, "type")
        .otherwise("total")
    )
    account = when(is_non_empty("accountId"), col("accountId"))
    grouping_sets = [
        ["currency", *keys]
        for keys in (["month", "transactionType"], ["month"], ["transactionType"], [])
    ]
    return (
        transactions.groupBy(
            "currency",
            format_month("day").alias("month"),
            "transactionType",
            account.alias("account"),
        )
        .agg(*measures("txCount", "creditCents", "debitCents"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            F.sum("txCount").alias("txCount"),
            count_distinct("account").alias("accounts"),
            F.sum("creditCents").alias("creditCents"),
            F.sum("debitCents").alias("debitCents"),
        )
        .select(
            "currency",
            "grain",
            "month",
            "transactionType",
            "txCount",
            "accounts",
            "creditCents",
            "debitCents",
        )
    )


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first active month."""
    months_since = (
        (year("month") - year("firstMonth")) * 12 + month("month") - month("firstMonth")
    )
    # Every customer is active in their cohort month, so the maximum monthly count equals the cohort size.
    cohort_size = F.max("activeCustomers").over(Window.partitionBy("cohortMonth"))
    return (
        transactions.filter(is_non_empty("customerId"))
        .select("customerId", trunc("day", "month").alias("month"))
        .distinct()
        .withColumn("firstMonth", F.min("month").over(Window.partitionBy("customerId")))
        .groupBy("firstMonth", "month")
        .agg(count("*").alias("activeCustomers"))
        .select(
            format_month("firstMonth").alias("cohortMonth"),
            months_since.alias("monthsSince"),
            "activeCustomers",
        )
        .withColumn("cohortSize", cohort_size)
        .withColumn("retention", col("activeCustomers") / col("cohortSize"))
    )

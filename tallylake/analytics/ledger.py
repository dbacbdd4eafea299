"""Ledger checks on amounts and balances. Inputs have one row per transaction, with the event date as ``day``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    month,
    sequence,
    struct,
    when,
)

from tallylake.functions.text import is_non_empty
from tallylake.operators.dedup import last_per_key, filter_timestamped_events
from tallylake.operators.quantiles import (
    discrete_percentile,
    build_histogram,
    with_cumulative_counts,
)
from tallylake.operators.skew import (
    lookup,
    lag_row,
    running_sum,
    with_skew_safe_windows,
)
from tallylake.sources.scratch import materialize

BOOKING_ORDER = ["instant", "messageSeq"]

DOUBLE_CHARGE_SECONDS = 300

MONTHLY_GAP_DAYS = (25, 35)
MIN_PAYMENT_DAYS = 4
MIN_MONTHLY_SHARE = 0.75

MIN_DEBITS_FOR_OUTLIERS = 10
OUTLIER_MAD_THRESHOLD = 10


def find_balance_mismatches(transactions: DataFrame) -> DataFrame:
    """Find transactions whose balance is not the previous balance plus their amount, indicating missing or bad data."""
    amount = when(col("currency") == col("balanceCurrency"), col("amountCents"))
    bookings = filter_timestamped_events(
        transactions.filter(is_non_empty("accountId"))
    ).select(
        "transactionId",
        "accountId",
        *BOOKING_ORDER,
        "balanceAfterCents",
        amount.alias("amount"),
    )
    return (
        with_skew_safe_windows(
            bookings,
            ["accountId"],
            BOOKING_ORDER,
            before=lag_row("transactionId", "balanceAfterCents"),
        )
        .select(
            "transactionId",
            "accountId",
            col("before.transactionId").alias("previousTransactionId"),
            (col("before.balanceAfterCents") + col("amount")).alias("expectedCents"),
            "balanceAfterCents",
        )
        .withColumn("gapCents", col("balanceAfterCents") - col("expectedCents"))
        .filter(col("gapCents") != 0)
    )


def month_end_balances(transactions: DataFrame, year: int) -> DataFrame:
    """Return each account's last known balance at each month end of ``year``, forward-filling inactive months."""
    has_balance = is_non_empty("accountId") & col("balanceAfterCents").isNotNull()
    balances = filter_timestamped_events(
        transactions.filter(has_balance & (F.year("day") <= year))
    )
    balances = balances.withColumn(
        "month", when(F.year("day") < year, 1).otherwise(month("day"))
    )
    # The window has at most twelve rows per account. Time zone offsets can give a booking from an earlier month the
    # later timestamp.
    month_window = Window.partitionBy("accountId").orderBy("month")
    latest = F.max(
        struct(*BOOKING_ORDER, "balanceAfterCents", "balanceCurrency", "day")
    ).over(month_window)
    return (
        last_per_key(balances, ["accountId", "month"], BOOKING_ORDER)
        .select(
            "accountId",
            "month",
            latest.alias("latest"),
            lead("month", default=13).over(month_window).alias("next"),
        )
        .withColumn("month", explode(sequence("month", col("next") - 1)))
        .select(
            "accountId",
            last_day(make_date(lit(year), "month", lit(1))).alias("monthEnd"),
            col("latest.balanceAfterCents").alias("balanceCents"),
            "latest.balanceCurrency",
            col("latest.day").alias("asOfDay"),
        )
    )


def match_internal_transfers(transactions: DataFrame) -> DataFrame:
    """Reconcile internal transfer legs by ``bankReference`` as matched, mismatched, one_leg or ambiguous.

    Matched rows include both accounts, the amount and the ``day`` of the debit leg. Legs are aggregated rather than
    self-joined, so a heavily skewed key adds no extra cost.
    """
    amount = col("amountCents")
    leg_count = col("legs")

    def get_leg_value(leg_filter: Column, col_name: str) -> Column:
        return F.max(when(leg_filter & is_non_empty("accountId"), col(col_name)))

    transfer_aggs = {
        "fromAccountId": get_leg_value(amount < 0, "accountId"),
        "toAccountId": get_leg_value(amount > 0, "accountId"),
        "transferCents": get_leg_value(amount > 0, "amountCents"),
        "day": get_leg_value(amount < 0, "day"),
    }
    is_matched = (
        (leg_count == 2)
        & (col("netCents") == 0)
        & (col("fromAccountId") != col("toAccountId"))
    )
    outcome = (
        when(leg_count == 1, "one_leg")
        .when(leg_count > 2, "ambiguous")
        .when(is_matched, "matched")
        .otherwise("mismatched")
    )
    return (
        transactions.filter(col("isInternal") & is_non_empty("bankReference"))
        .groupBy("bankReference")
        .agg(
            count("*").alias("legs"),
            coalesce(F.sum(amount), lit(0)).alias("netCents"),
            *(expr.alias(name) for name, expr in transfer_aggs.items()),
        )
        .select(
            "bankReference",
            "legs",
            "netCents",
            outcome.alias("outcome"),
            *(when(is_matched, col(name)).alias(name) for name in transfer_aggs),
        )
    )


def find_recurring_payments(transactions: DataFrame) -> DataFrame:
    """Find monthly payments (e.g. salary or rent) between an account and a counterparty, with their median amount."""
    series_keys = ["accountId", "counterpartyIban", "direction"]
    amount = col("amountCents")
    payments = materialize(
        transactions.filter(
            is_non_empty("accountId") & is_non_empty("counterpartyIban") & (amount != 0)
        )
        .withColumns(
            {
                "direction": when(amount > 0, "credit").otherwise("debit"),
                "cents": F.abs(amount),
            }
        )
        .select(*series_keys, "day", "cents")
    )
    # The window runs over the distinct days of a series, so partition size is bounded by the date range.
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy(*series_keys).orderBy("day"))
    )
    payment_days = col("paymentDays")
    series = materialize(
        payments.select(*series_keys, "day")
        .distinct()
        .withColumn("isMonthly", gap_days.between(*MONTHLY_GAP_DAYS))
        .groupBy(*series_keys)
        .agg(
            count("*").alias("paymentDays"),
            F.min("day").alias("firstDay"),
            F.max("day").alias("lastDay"),
            count_if("isMonthly").alias("monthlyGaps"),
        )
        .filter(
            (payment_days >= MIN_PAYMENT_DAYS)
            & (col("monthlyGaps") >= MIN_MONTHLY_SHARE * (payment_days - 1))
        )
        .drop("monthlyGaps")
    )
    histogram = build_histogram(
        lookup(payments, series, series_keys, "inner"), series.columns, "cents"
    )
    return (
        with_cumulative_counts(histogram, series_keys, "cents")
        .groupBy(*series.columns)
        .agg(discrete_percentile("cents", 50).alias("typicalCents"))
    )


def find_double_charges(
    transactions: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find debits that duplicate the previous one under a new id, which deduplication by id cannot catch."""
    charge_keys = ["accountId", "counterpartyIban", "amountCents", "currency"]
    debits = transactions.filter(
        (col("amountCents") < 0)
        & is_non_empty("accountId")
        & is_non_empty("counterpartyIban")
    )
    debits = filter_timestamped_events(debits).select(
        "transactionId", *charge_keys, *BOOKING_ORDER
    )
    return (
        with_skew_safe_windows(
            debits,
            charge_keys,
            BOOKING_ORDER,
            before=lag_row("transactionId", "instant"),
        )
        .select(
            "transactionId",
            col("before.transactionId").alias("previousTransactionId"),
            "accountId",
            "amountCents",
            (col("instant") - col("before.instant")).alias("gapSeconds"),
        )
        .filter(col("gapSeconds") <= within_seconds)
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the debit it reverses. The gold layer counts such a pair as both spend and income.

    A credit reverses the latest unreversed debit with the same amount, account, counterparty and currency, regardless
    of age (LIFO). As in bracket matching, a running sum of +1 per debit and -1 per credit gives a credit the same
    depth as its debit, and the two are adjacent within that depth. This avoids a self-join.
    """
    match_keys = ["accountId", "counterpartyIban", "currency", "refundCents"]
    amount, step = col("amountCents"), col("step")
    is_external = (
        is_non_empty("accountId")
        & is_non_empty("counterpartyIban")
        & ~col("isInternal").eqNullSafe(True)
    )
    bookings = materialize(
        filter_timestamped_events(transactions.filter(is_external & (amount != 0)))
        .withColumns(
            {"refundCents": F.abs(amount), "step": when(amount < 0, 1).otherwise(-1)}
        )
        .select("transactionId", *match_keys, *BOOKING_ORDER, "day", "step")
    )
    candidates = (
        bookings.groupBy(*match_keys)
        .agg((F.min(step) < F.max(step)).alias("bothWays"))
        .filter(col("bothWays"))
    )
    bookings = materialize(
        lookup(
            bookings,
            materialize(candidates.select(*match_keys)),
            match_keys,
            "left_semi",
        )
    )
    with_depth = with_skew_safe_windows(
        bookings, match_keys, BOOKING_ORDER, open=running_sum("step")
    )
    with_depth = with_depth.withColumn("level", greatest("open", col("open") - step))
    return (
        with_skew_safe_windows(
            with_depth,
            [*match_keys, "level"],
            BOOKING_ORDER,
            debit=lag_row("transactionId", "day"),
        )
        .withColumns(
            {
                "debitTransactionId": col("debit.transactionId"),
                "daysLater": datediff("day", "debit.day"),
            }
        )
        .filter((step < 0) & col("debit").isNotNull())
        .select(
            "transactionId",
            "debitTransactionId",
            "accountId",
            "currency",
            "refundCents",
            "daysLater",
        )
    )


def find_amount_outliers(transactions: DataFrame) -> DataFrame:
    """Find debits far above their counterparty's median, measured in median absolute deviations (MAD).

    Medians are used because the outliers themselves, such as amounts scaled by 100, would distort a mean.
    """
    group_keys = ["counterpartyIban", "currency"]
    deviation = col("debitCents") - col("medianCents")
    debits = materialize(
        transactions.filter(
            is_non_empty("counterpartyIban") & (col("amountCents") < 0)
        ).select("transactionId", *group_keys, F.abs("amountCents").alias("debitCents"))
    )
    medians = materialize(
        with_cumulative_counts(
            build_histogram(debits, group_keys, "debitCents"), group_keys, "debitCents"
        )
        .filter(col("total") >= MIN_DEBITS_FOR_OUTLIERS)
        .groupBy(*group_keys)
        .agg(discrete_percentile("debitCents", 50).alias("medianCents"))
    )
    abs_deviations = lookup(debits, medians, group_keys, "inner").withColumn(
        "distance", F.abs(deviation)
    )
    mad_stats = materialize(
        with_cumulative_counts(
            build_histogram(abs_deviations, medians.columns, "distance"),
            group_keys,
            "distance",
        )
        .groupBy(*medians.columns)
        .agg(discrete_percentile("distance", 50).alias("deviationCents"))
        .filter(col("deviationCents") > 0)
    )
    threshold = col("deviationCents").cast("decimal(20,0)") * OUTLIER_MAD_THRESHOLD
    return lookup(debits, mad_stats, group_keys, "inner").filter(deviation > threshold)

"""Card velocity features: recent card activity before each payment.

Payments are pre-aggregated per card and second, and no window covers more than two weeks of those
aggregates. This bounds the window partition size, even for a card with a third of all payments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    struct,
    try_divide,
    zeroifnull,
)

from riskloom.functions.missing import finite_or_null_sql
from riskloom.operators.skew import clear_known_partitioning
from riskloom.runtime import checkpoint_dataframe
from riskloom.schema import KEY

HOUR, DAY, WEEK = 3600, 86_400, 604_800

_CARD_TIME_KEYS = ["card1", "transactiondt"]


def _compute_rolling_counts(per_second_df: DataFrame) -> DataFrame:
    """Aggregate payments over the preceding hour, day and week for each card and second.

    Time is bucketed into periods of the lookback length. Each lookback covers the start of the current
    period and the end of the previous one, so it can be computed from two running sums without subtraction.
    """
    bucketed_df = (
        per_second_df.selectExpr("*", f"explode(array({HOUR}, {DAY}, {WEEK})) AS span")
        .selectExpr("*", "explode(array(0, 1)) AS periods_back")
        .selectExpr(
            "*",
            "floor(transactiondt / span) + periods_back AS period",
            "pmod(transactiondt, span) AS within",
        )
    )
    period_window = Window.partitionBy("card1", "span", "period")
    prefix_window = period_window.orderBy("within").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = period_window.orderBy(desc("within")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    rolling_sums = {
        name: zeroifnull(
            expr(f"sum(if(periods_back = 0, {name}, NULL))").over(prefix_window)
        )
        + zeroifnull(
            expr(f"sum(if(periods_back = 1, {name}, NULL))").over(suffix_window)
        )
        for name in ("payments", "total")
    }
    feature_specs = {
        "count_1h": ("payments", HOUR),
        "count_24h": ("payments", DAY),
        "count_7d": ("payments", WEEK),
        "amount_24h": ("total", DAY),
    }
    pivot_exprs = [
        expr(f"max(if(span = {span}, {value_col}, NULL)) AS {name}")
        for name, (value_col, span) in feature_specs.items()
    ]
    return (
        bucketed_df.withColumns(rolling_sums)
        .filter("periods_back = 0")
        .groupBy(*_CARD_TIME_KEYS)
        .agg(*pivot_exprs)
    )


def _compute_cumulative_stats(per_second_df: DataFrame) -> DataFrame:
    """Compute the time since the last payment and the mean prior amount for each card and second.

    Combines running aggregates within the current week with totals from prior weeks.
    """
    agg_funcs = {"total": F.sum, "amounts": F.sum, "transactiondt": F.max}
    bucketed_df = per_second_df.withColumn("week", floor(col("transactiondt") / WEEK))

    weekly_df = bucketed_df.groupBy("card1", "week").agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    prior_weeks_window = (
        Window.partitionBy("card1")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_weeks_stats = struct(
        *[
            agg_func(name).over(prior_weeks_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ]
    )

    intra_week_window = (
        Window.partitionBy("card1", "week")
        .orderBy("transactiondt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    amount_sum, amount_count = (
        zeroifnull(F.sum(name).over(intra_week_window)) + zeroifnull(f"carried.{name}")
        for name in ("total", "amounts")
    )
    last_payment_time = coalesce(
        F.max("transactiondt").over(intra_week_window), "carried.transactiondt"
    )
    return bucketed_df.join(
        weekly_df.select("card1", "week", prior_weeks_stats.alias("carried")),
        ["card1", "week"],
    ).select(
        *_CARD_TIME_KEYS,
        (col("transactiondt").cast("bigint") - last_payment_time).alias(
            "seconds_since_last"
        ),
        try_divide(amount_sum, amount_count).alias("usual_amount"),
    )


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Return one row per payment with count, amount and recency features from the card's strictly earlier payments.

    Payments are deduplicated by taking the minimum card and time and the maximum finite amount.
    Payments with a null card or time are excluded from all card history and get null features.
    """
    payments = checkpoint_dataframe(
        transactions.groupBy(KEY).agg(
            *[F.min(name).alias(name) for name in _CARD_TIME_KEYS],
            F.max(expr(finite_or_null_sql("transactionamt"))).alias("amount"),
        )
    )
    agg_exprs = (
        count("*").alias("payments"),
        count("amount").alias("amounts"),
        F.sum("amount").alias("total"),
    )
    per_second_df = checkpoint_dataframe(
        payments.dropna(subset=_CARD_TIME_KEYS)
        .groupBy(*_CARD_TIME_KEYS)
        .agg(*agg_exprs)
    )
    velocity_df = clear_known_partitioning(
        _compute_rolling_counts(per_second_df).join(
            _compute_cumulative_stats(per_second_df), _CARD_TIME_KEYS
        ),
        "card1",
    )
    return payments.join(velocity_df, _CARD_TIME_KEYS, "left").select(
        *payments.columns, *velocity_df.drop(*_CARD_TIME_KEYS).columns
    )

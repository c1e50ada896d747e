"""Churn and contraction analysis by account health, reason code and tenure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    datediff,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    product,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyfall.functions.dates import trunc_to_month, month_start
from tallyfall.functions.frames import is_true, create_small_dataframe, coalesce_unknown
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.medians import build_histogram, histogram_median
from tallyfall.functions.numbers import MONEY_TYPE, money_sum
from tallyfall.operators.health import is_low_rating
from tallyfall.operators.revenue import (
    ACCOUNT_MONTH_KEY,
    counts_as_churn,
    get_valid_churn_events,
    movement_mrr,
)

ROOT_CAUSE_SIGNALS = (
    "health_score",
    "health_tier",
    "total_error_count",
    "avg_satisfaction_score",
    "escalation_count",
    "total_usage_count",
)

CORRELATED_SIGNALS = (
    "health_score",
    "total_usage_count",
    "total_error_count",
    "support_tickets_count",
    "avg_satisfaction_score",
    "escalation_count",
)


def churn_root_cause(churn_events: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Join each qualifying churn event, including duplicates, to its account's health signals for that month."""
    events = churn_events.filter(counts_as_churn()).select(
        "account_id",
        trunc_to_month("churn_date").alias("report_month"),
        "churn_event_id",
        "reason_code",
    )
    health = scorecard.select(*ACCOUNT_MONTH_KEY, *ROOT_CAUSE_SIGNALS)
    return lookup_join(events, health, ACCOUNT_MONTH_KEY, spread_by="churn_event_id")


def churn_drivers(
    root_cause: DataFrame, low_usage_threshold: int = 100, high_error_threshold: int = 3
) -> DataFrame:
    """Label each root-cause row with a churn driver based on engagement, error and support flags."""
    risk_flags = {
        "low_engagement": col("total_usage_count") < low_usage_threshold,
        "high_errors": col("total_error_count") >= high_error_threshold,
        "poor_support": is_true(is_low_rating("avg_satisfaction_score"))
        | (col("escalation_count") > 0),
    }
    flag_count = expr(" + ".join(f"int({flag})" for flag in risk_flags))
    label = (
        when(flag_count == 0, "none")
        .when(
            flag_count == 1, coalesce(*(when(col(flag), flag) for flag in risk_flags))
        )
        .when(flag_count > 1, "combination")
        .otherwise("no_signal")
    )
    return root_cause.withColumns(risk_flags).select(
        "churn_event_id", *ACCOUNT_MONTH_KEY, *risk_flags, label.alias("driver")
    )


def compare_health_to_lost_mrr(
    health_summary: DataFrame, waterfall: DataFrame
) -> DataFrame:
    """Join the monthly health summary to churn and contraction MRR. Amounts are null for months with no movements."""
    losses = waterfall.groupBy("report_month").agg(
        movement_mrr("churn"), movement_mrr("contraction")
    )
    monthly_health = health_summary.select(
        "report_month",
        *(f"{group}_accounts" for group in ("total", "healthy", "at_risk", "critical")),
        "avg_health_score",
    )
    downside_mrr = (col("churn_mrr") + col("contraction_mrr")).cast(MONEY_TYPE)
    return monthly_health.join(losses, "report_month", "left").withColumn(
        "total_downside_mrr", downside_mrr
    )


def flag_churn_anomalies(
    waterfall: DataFrame, z_score_threshold: float = 2.0
) -> DataFrame:
    """Flag months whose churned MRR is more than ``z_score_threshold`` standard deviations above the overall mean."""
    monthly_churn = waterfall.groupBy("report_month").agg(movement_mrr("churn"))
    churned_mrr = F.abs("churn_mrr")
    global_window = Window.partitionBy()
    churn_stats = monthly_churn.select(
        "report_month",
        churned_mrr.alias("churned_mrr"),
        (F.sum(churned_mrr).over(global_window) / count("*").over(global_window))
        .cast("double")
        .alias("mean_mrr"),
        stddev_samp(churned_mrr).over(global_window).alias("stddev_mrr"),
    )
    upper_bound = col("mean_mrr") + z_score_threshold * col("stddev_mrr")
    return churn_stats.withColumn(
        "is_anomaly", is_true(col("churned_mrr") > upper_bound)
    )


def health_churn_correlation(
    scorecard: DataFrame,
    churn_events: DataFrame,
    as_of: date,
    signals: Sequence[str] = CORRELATED_SIGNALS,
    max_lead_months: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation between each signal and churn 0 to ``max_lead_months`` months later.

    Only outcomes in months that were complete at ``as_of`` are included. A bitmask lets one join cover all
    lead times: bit n of ``churn_ahead`` is set if the account has a churn event n months later.
    """
    leads = range(max_lead_months + 1)
    exploded_leads = explode(lit(list(leads)))
    future_churn = (
        get_valid_churn_events(churn_events)
        .withColumn("lead_months", exploded_leads)
        .groupBy(
            "account_id",
            add_months("report_month", -col("lead_months")).alias("report_month"),
        )
        .agg(expr("bit_or(shiftleft(1L, lead_months))").alias("churn_ahead"))
    )
    observations = (
        scorecard.join(future_churn, ACCOUNT_MONTH_KEY, "left")
        .select(
            "report_month",
            "churn_ahead",
            array(*(col(s).cast("double") for s in signals)).alias("all"),
        )
        .withColumn("lead_months", exploded_leads)
        .filter(add_months("report_month", "lead_months") < month_start(as_of))
        .selectExpr(
            "lead_months",
            "int(getbit(coalesce(churn_ahead, 0), lead_months)) as outcome",
            "posexplode(all) as (signal_no, value)",
        )
        .filter("value is not null")
    )
    has_variance = expr("min(value) < max(value) and min(outcome) < max(outcome)")
    pearson = try_divide(
        covar_pop("value", "outcome"), stddev_pop("value") * stddev_pop("outcome")
    )
    correlations = observations.groupBy("signal_no", "lead_months").agg(
        count("*").alias("observations"),
        F.sum("outcome").alias("churned"),
        when(has_variance, pearson).alias("correlation"),
    )
    signal_lead_pairs = create_small_dataframe(
        scorecard.sparkSession,
        [
            (index, signal, lead)
            for index, signal in enumerate(signals)
            for lead in leads
        ],
        "signal_no int, signal_name string, lead_months int",
    )
    return (
        signal_lead_pairs.join(correlations, ["signal_no", "lead_months"], "left")
        .select("signal_name", "lead_months", "observations", "churned", "correlation")
        .fillna(0, ["observations", "churned"])
    )


def count_churn_by_reason(churn_fact: DataFrame) -> DataFrame:
    """Count distinct churn events by industry and reason code, with subtotals for each and a grand total."""
    events = (
        churn_fact.filter(counts_as_churn())
        .select(
            "churn_event_id",
            "account_id",
            coalesce_unknown("industry"),
            coalesce_unknown("reason_code"),
            "refund_amount_usd",
            "days_to_churn",
        )
        .distinct()
    )

    def build_grouping_set(name: str, *dimensions: str) -> Column:
        fields = (
            col(column) if column in dimensions else lit("all").alias(column)
            for column in group_cols[1:]
        )
        return struct(lit(name).alias("group_level"), *fields)

    group_cols = ["group_level", "industry", "reason_code"]
    grouping_sets = array(
        build_grouping_set("industry_reason", "industry", "reason_code"),
        build_grouping_set("industry", "industry"),
        build_grouping_set("reason", "reason_code"),
        build_grouping_set("total"),
    )
    exploded_events = events.select(
        inline(grouping_sets), "account_id", "refund_amount_usd", "days_to_churn"
    )
    account_counts = exploded_events.groupBy(*group_cols).agg(
        count_distinct("account_id").alias("account_count")
    )
    totals = (
        build_histogram(
            exploded_events,
            group_cols,
            "days_to_churn",
            F.sum("refund_amount_usd").alias("refunds"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("event_count"),
            money_sum("refunds").alias("refund_total"),
            histogram_median("days_to_churn").alias("median_days_to_churn"),
        )
    )
    return totals.join(account_counts, group_cols).select(
        *group_cols,
        "event_count",
        "account_count",
        "refund_total",
        "median_days_to_churn",
    )


def estimate_account_survival(
    accounts: DataFrame, churn_events: DataFrame, as_of: date, period_days: int = 30
) -> DataFrame:
    """Compute Kaplan-Meier survival curves per industry from signup to first churn, right-censored at ``as_of``."""
    churn_dates = (
        churn_events.filter(col("churn_date") <= as_of)
        .select("account_id", "churn_date")
        .distinct()
    )
    valid_churn_date = when(col("churn_date") >= col("signup_date"), col("churn_date"))
    lifetimes = (
        accounts.filter(col("signup_date") <= as_of)
        .join(churn_dates, "account_id", "left")
        .groupBy("account_id", "industry", "signup_date")
        .agg(F.min(valid_churn_date).alias("first_churn"))
    )
    tenure = floor(
        datediff(coalesce("first_churn", lit(as_of)), "signup_date") / period_days
    )
    period_counts = lifetimes.groupBy(
        coalesce_unknown("industry"), tenure.cast("int").alias("tenure_period")
    ).agg(
        count("first_churn").alias("churned"),
        count_if(col("first_churn").isNull()).alias("censored"),
    )
    industry_window = Window.partitionBy("industry")
    at_risk = F.sum(col("churned") + col("censored")).over(
        industry_window.orderBy(desc("tenure_period"))
    )
    survival = product(1 - col("churned") / col("at_risk")).over(
        industry_window.orderBy("tenure_period")
    )
    return period_counts.withColumn("at_risk", at_risk).select(
        "industry",
        "tenure_period",
        "at_risk",
        "churned",
        "censored",
        survival.alias("survival"),
    )

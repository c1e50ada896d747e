"""Customer and revenue retention metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, first, least, lit

from tallyfall.functions.dates import month_index, month_start, calendar_months_between
from tallyfall.functions.intervals import explode_months, aggregate_intervals
from tallyfall.functions.numbers import MONEY_TYPE, money_sum, coalesce_zero
from tallyfall.operators.revenue import mrr_steps


def compute_cohort_retention(terms: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly account and MRR retention up to ``as_of``, with cohorts defined by first paid month."""
    paid_steps = (
        mrr_steps(terms)
        .filter("mrr > 0")
        .withColumnRenamed("first_active_month", "cohort_month")
    )
    cohort_totals = aggregate_intervals(
        paid_steps, ["cohort_month"], mrr=col("mrr"), active_accounts=lit(1)
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("starts")
    cohort_steps = cohort_totals.withColumns(
        {
            "cohort_accounts": first("active_accounts").over(cohort_window),
            "cohort_mrr": first("mrr").over(cohort_window),
            "stops": least("stops", lit(month_start(as_of, 1))),
        }
    )
    return explode_months(cohort_steps).select(
        "cohort_month",
        calendar_months_between("cohort_month", "report_month").alias("months_since"),
        "cohort_accounts",
        "active_accounts",
        col("mrr").cast(MONEY_TYPE),
        expr("active_accounts / cohort_accounts").alias("account_retention"),
        expr("double(mrr) / double(cohort_mrr)").alias("mrr_retention"),
    )


def compute_revenue_retention(
    account_mrr: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute net and gross revenue retention for the accounts that were paying ``months`` months earlier.

    Gross retention excludes expansion by capping each account at its base MRR.
    """
    lookahead_window = (
        Window.partitionBy("account_id")
        .orderBy("month_no")
        .rangeBetween(months, months)
    )
    mrr_pairs = account_mrr.withColumn("month_no", month_index("report_month")).select(
        add_months("report_month", months).alias("report_month"),
        col("mrr").alias("before"),
        F.max("mrr").over(lookahead_window).alias("now"),
    )
    return (
        mrr_pairs.filter(col("report_month") <= as_of)
        .groupBy("report_month")
        .agg(
            count("*").alias("base_accounts"),
            count("now").alias("retained_accounts"),
            money_sum("before").alias("base_mrr"),
            money_sum("now").alias("current_mrr"),
            money_sum(least("before", coalesce_zero("now"))).alias("kept_mrr"),
        )
        .selectExpr(
            "*",
            "double(current_mrr) / double(base_mrr) as net_retention",
            "double(kept_mrr) / double(base_mrr) as gross_retention",
        )
    )

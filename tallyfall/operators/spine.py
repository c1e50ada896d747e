"""Monthly date spine mapping paid subscriptions to the months in which they generate revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit

from tallyfall.functions.dates import (
    trunc_to_month,
    month_start,
    calendar_months_between,
)
from tallyfall.functions.intervals import explode_months

SPINE_COLUMNS = (
    "subscription_id",
    "account_id",
    "report_month",
    "plan_tier",
    "seats",
    "mrr_amount",
    "start_date",
    "end_date",
    "upgrade_flag",
    "downgrade_flag",
    "churn_flag",
    "billing_frequency",
)


def is_paid() -> Column:
    """Return a predicate for non-trial subscriptions with positive MRR. A null ``is_trial`` does not match."""
    return ~col("is_trial") & (col("mrr_amount") > 0)


def paid_terms(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return paid subscriptions with the month interval they cover, dropping empty intervals.

    The start month is inclusive and the end month exclusive, with no proration. An open-ended subscription
    runs through the month of ``as_of``, whereas an explicit end date is used as is, even if it is later.
    """
    end_month = coalesce(trunc_to_month("end_date"), lit(month_start(as_of, 1)))
    terms = subscriptions.filter(is_paid()).withColumns(
        {"starts": trunc_to_month("start_date"), "stops": end_month}
    )
    return terms.filter("starts < stops")


def build_monthly_spine(terms: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode each paid term into one row per month it covers, without a join or shuffle."""
    return explode_months(terms).selectExpr(*SPINE_COLUMNS, *extra_exprs)


def build_month_calendar(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Generate every month from the first paid start through the last paid end, using ``as_of`` for null end dates."""
    start_month = trunc_to_month(F.min("start_date"))
    end_month = add_months(trunc_to_month(F.max(coalesce("end_date", lit(as_of)))), 1)
    months = explode_months(
        subscriptions.filter(is_paid()).agg(
            start_month.alias("starts"), end_month.alias("stops")
        ),
        "month_start",
    )
    return months.select(
        "month_start",
        calendar_months_between("starts", "month_start").alias("month_index"),
    )

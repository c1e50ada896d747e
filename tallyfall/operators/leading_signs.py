"""Account health as a leading indicator of the following month's MRR movements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, count_if, desc, lag, when

from tallyfall.functions.dates import month_index, month_start
from tallyfall.functions.joins import force_shuffle_join
from tallyfall.functions.numbers import money_sum
from tallyfall.operators.health import AT_RISK_MIN_SCORE, health_tier_or_default
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY


def shift_months(df: DataFrame, months: int) -> DataFrame:
    """Shift ``report_month`` by ``months`` so rows can be joined to a later or earlier month."""
    return df.withColumn("report_month", add_months("report_month", months))


def with_next_movement(
    account_months: DataFrame, movements: DataFrame, movement_type: str
) -> DataFrame:
    """Add ``next_change``: the amount of next month's movement if it is of the given type, else null."""
    matching_movements = movements.filter(col("movement_type") == movement_type)
    next_movements = shift_months(matching_movements, -1).selectExpr(
        *ACCOUNT_MONTH_KEY, "mrr_change as next_change"
    )
    return account_months.join(next_movements, ACCOUNT_MONTH_KEY, "left")


def early_warning(account_mrr: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return paying accounts that were critical in the prior month, with their consecutive critical month count."""
    account_window = Window.partitionBy("account_id").orderBy("report_month")
    month_no = month_index("report_month")
    is_consecutive = lag("report_month").over(account_window) == add_months(
        "report_month", -1
    )
    flagged = _get_prior_month_critical_scores(scorecard).withColumn(
        "run_start", when(is_consecutive, None).otherwise(month_no)
    )
    streaks = flagged.withColumn(
        "critical_months", month_no - F.max("run_start").over(account_window) + 1
    )
    warning_accounts = streaks.join(force_shuffle_join(account_mrr), ACCOUNT_MONTH_KEY)
    return warning_accounts.select(
        *ACCOUNT_MONTH_KEY, "mrr", "prior_health_score", "critical_months"
    )


def contraction_insights(movements: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Summarize monthly contractions by prior-month health tier, including how many followed a support ticket."""
    return (
        movements.filter("movement_type = 'contraction'")
        .join(shift_months(scorecard, 1), ACCOUNT_MONTH_KEY, "left")
        .groupBy("report_month", health_tier_or_default().alias("prior_health_tier"))
        .agg(
            count("*").alias("account_count"),
            money_sum("mrr_change").alias("contraction_mrr"),
            count_if(col("support_tickets_count") > 0).alias("accounts_with_tickets"),
            avg(col("health_score").cast("double")).alias("avg_prior_health_score"),
        )
    )


def expansion_validation(movements: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return expansions that directly follow a critical month, with the account's next churn month."""
    latest_first = Window.partitionBy("account_id").orderBy(desc("report_month"))
    churn_month = when(col("movement_type") == "churn", col("report_month"))
    return (
        movements.filter("movement_type in ('expansion', 'churn')")
        .withColumn("next_churn_month", F.min(churn_month).over(latest_first))
        .filter("movement_type = 'expansion'")
        .join(_get_prior_month_critical_scores(scorecard), ACCOUNT_MONTH_KEY)
        .select(
            *ACCOUNT_MONTH_KEY,
            "previous_mrr",
            "current_mrr",
            "mrr_change",
            "prior_health_score",
            "next_churn_month"
        )
    )


def compute_churn_rate_by_health_tier(
    account_mrr: DataFrame, scorecard: DataFrame, movements: DataFrame, as_of: date
) -> DataFrame:
    """Compute paying accounts, MRR and the next-month churn of both for each complete month and health tier."""
    paying = account_mrr.filter(col("report_month") < month_start(as_of))
    return (
        with_next_movement(
            paying.join(scorecard, ACCOUNT_MONTH_KEY, "left"), movements, "churn"
        )
        .groupBy("report_month", health_tier_or_default().alias("health_tier"))
        .agg(
            count("*").alias("paying_accounts"),
            money_sum("mrr").alias("mrr"),
            count("next_change").alias("churned_accounts"),
            money_sum(-col("next_change")).alias("churned_mrr"),
        )
        .withColumn("churn_rate", col("churned_accounts") / col("paying_accounts"))
    )


def _get_prior_month_critical_scores(scorecard: DataFrame) -> DataFrame:
    critical = scorecard.filter(
        col("report_month").isNotNull() & (col("health_score") < AT_RISK_MIN_SCORE)
    )
    return shift_months(critical, 1).selectExpr(
        *ACCOUNT_MONTH_KEY, "health_score as prior_health_score"
    )

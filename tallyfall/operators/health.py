"""Account health: monthly usage and support signals, health scores and summary statistics."""

from dataclasses import dataclass
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.medians import build_histogram, histogram_median
from tallyfall.functions.numbers import (
    Ratio,
    seconds_to_minutes,
    coalesce_zero,
    rounded_mean,
    rounded_ratio,
    with_rounded_sum,
)
from tallyfall.operators.facts import speed_tier
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY

# Health tiers and the minimum scores for the top two.
HEALTHY, AT_RISK, CRITICAL, NO_ACTIVITY = HEALTH_TIERS = (
    "healthy",
    "at_risk",
    "critical",
    "no_activity",
)
HEALTHY_MIN_SCORE = Decimal("0.75")
AT_RISK_MIN_SCORE = Decimal("0.50")

# Per-component weights in percent. The single-source weight applies when a month has only usage or only tickets.
USAGE_COMPONENT_WEIGHT = 30
SUPPORT_COMPONENT_WEIGHT = 20
SINGLE_SOURCE_COMPONENT_WEIGHT = 50

# Ratings below this count as low.
LOW_SATISFACTION_THRESHOLD = 3

SCORE_COMPONENTS = ("engagement", "reliability", "satisfaction", "calm")

_TOTAL_COLUMNS = (
    "feature_events",
    "total_usage_count",
    "total_error_count",
    "beta_feature_events",
    "total_usage_duration_mins",
    "support_tickets_count",
    "escalation_count",
    "low_satisfaction_tickets",
)


@dataclass(frozen=True)
class ScoreRule:
    """Rule for converting monthly signals into the four score components.

    ``full_engagement`` (uses per event) and ``full_satisfaction`` (rating) are the values at which each component is 1.
    Satisfaction defaults to 0.5 without a rating. If ``clamped``, engagement and reliability are limited to [0, 1].
    """

    full_engagement: int = 100
    full_satisfaction: int = 100
    clamped: bool = False

    def terms(self) -> dict[str, Ratio]:
        """Return the score components of a scorecard row as exact ratios."""
        usage_count = col("total_usage_count")
        error_count = col("total_error_count")
        target_usage = greatest("feature_events", lit(1)) * self.full_engagement
        if self.clamped:
            usage_count = least(greatest(usage_count, lit(0)), target_usage)
            error_count = greatest(error_count, lit(0))
        target_rating = self.full_satisfaction * 100
        rating = coalesce(
            (col("avg_satisfaction_score") * 100).cast("bigint"),
            lit(target_rating // 2),
        )
        return {
            "engagement": Ratio(usage_count, target_usage),
            "reliability": Ratio(lit(1), error_count + 1),
            "satisfaction": Ratio(rating, lit(target_rating)),
            "calm": Ratio(lit(1), col("escalation_count") + 1),
        }

    def weighted_terms(self) -> list[Ratio]:
        """Return the weighted components in hundredths. An inactive source's weight goes to the other source."""
        has_usage = col("feature_events") > 0
        has_tickets = col("support_tickets_count") > 0
        usage_weight = (
            when(has_usage & has_tickets, USAGE_COMPONENT_WEIGHT)
            .when(has_usage, SINGLE_SOURCE_COMPONENT_WEIGHT)
            .when(has_tickets, 0)
        )
        support_weight = (
            when(has_usage & has_tickets, SUPPORT_COMPONENT_WEIGHT)
            .when(has_tickets, SINGLE_SOURCE_COMPONENT_WEIGHT)
            .when(has_usage, 0)
        )
        weights = {
            "engagement": usage_weight,
            "reliability": usage_weight,
            "satisfaction": support_weight,
            "calm": support_weight,
        }
        return [
            Ratio(weights[name] * numerator, denominator)
            for name, (numerator, denominator) in self.terms().items()
        ]


# The standard rule divides five-point ratings by 100, so any rating scores lower than a missing one.
STANDARD_SCORE_RULE = ScoreRule()
RESCALED_SCORE_RULE = ScoreRule(full_satisfaction=5, clamped=True)


def health_tier(score_col: str) -> Column:
    """Map a rounded score to its health tier, or ``no_activity`` if null."""
    score = col(score_col)
    return (
        when(score.isNull(), NO_ACTIVITY)
        .when(score < AT_RISK_MIN_SCORE, CRITICAL)
        .when(score < HEALTHY_MIN_SCORE, AT_RISK)
        .otherwise(HEALTHY)
    )


def health_tier_or_default() -> Column:
    """Default ``health_tier`` to ``no_activity`` after an outer join, since the scorecard omits inactive months."""
    return coalesce("health_tier", lit(NO_ACTIVITY))


def is_low_rating(rating_col: str) -> Column:
    """Return whether a rating is below the low satisfaction threshold, or null if it is missing."""
    return col(rating_col) < LOW_SATISFACTION_THRESHOLD


def aggregate_usage_signals(usage_fact: DataFrame) -> DataFrame:
    """Aggregate usage by account and month. Usage without a date is grouped under a null month."""
    return (
        usage_fact.filter("account_id is not null")
        .groupBy("account_id", trunc_to_month("usage_date").alias("report_month"))
        .agg(
            F.count("*").alias("feature_events"),
            F.sum("usage_count").alias("total_usage_count"),
            F.sum("error_count").alias("total_error_count"),
            count_if("is_beta_feature").alias("beta_feature_events"),
            seconds_to_minutes(F.sum("usage_duration_secs")).alias(
                "total_usage_duration_mins"
            ),
        )
    )


def aggregate_support_signals(ticket_fact: DataFrame) -> DataFrame:
    """Aggregate tickets by account and month. The ticket count is distinct; other metrics include duplicates."""
    hours_col = "resolution_time_hours"
    rating_col = "satisfaction_score"
    max_resolution_hours = when(F.count(hours_col) == F.count("*"), F.max(hours_col))
    return (
        ticket_fact.filter("account_id is not null")
        .groupBy("account_id", col("ticket_month").alias("report_month"))
        .agg(
            count_distinct("ticket_id").alias("support_tickets_count"),
            rounded_mean(F.sum(rating_col), F.count(rating_col), 2).alias(
                "avg_satisfaction_score"
            ),
            count_if("escalation_flag").alias("escalation_count"),
            count_if(is_low_rating(rating_col)).alias("low_satisfaction_tickets"),
            rounded_mean(F.sum(hours_col), F.count(hours_col), 1).alias(
                "avg_resolution_hours"
            ),
            speed_tier(max_resolution_hours).alias("slowest_resolution_tier"),
        )
    )


def score_health(
    signals: DataFrame, rule: ScoreRule = STANDARD_SCORE_RULE, prefix: str = "health"
) -> DataFrame:
    """Add ``<prefix>_score`` and ``<prefix>_tier`` to monthly signals."""
    score_col = f"{prefix}_score"
    scored = with_rounded_sum(signals, score_col, rule.weighted_terms())
    return scored.withColumn(f"{prefix}_tier", health_tier(score_col))


def build_health_scorecard(
    usage_fact: DataFrame, ticket_fact: DataFrame, rule: ScoreRule = STANDARD_SCORE_RULE
) -> DataFrame:
    """Build the signals, score and tier for each account-month with usage or tickets."""
    return score_signals(
        aggregate_usage_signals(usage_fact),
        aggregate_support_signals(ticket_fact),
        rule,
    )


def score_signals(
    usage: DataFrame,
    support: DataFrame,
    rule: ScoreRule = STANDARD_SCORE_RULE,
    how: Literal["full", "left"] = "full",
) -> DataFrame:
    """Join and score usage and support signals, filling missing totals with zero.

    If ``usage`` has a row for every account-month, a ``left`` join gives the same rows and keeps its partitioning.
    """
    return score_health(
        usage.join(support, ACCOUNT_MONTH_KEY, how).fillna(0, list(_TOTAL_COLUMNS)),
        rule,
    )


def rescale_health_scores(
    scorecard: DataFrame, rule: ScoreRule = RESCALED_SCORE_RULE
) -> DataFrame:
    """Return the components, score and tier under ``rule`` with the standard score and tier, skipping null months."""
    return score_health(
        scorecard.filter("report_month is not null"), rule, "rescaled"
    ).select(
        *ACCOUNT_MONTH_KEY,
        "health_score",
        "health_tier",
        *(component.estimate().alias(name) for name, component in rule.terms().items()),
        "rescaled_score",
        "rescaled_tier",
    )


def summarize_health(scorecard: DataFrame) -> DataFrame:
    """Summarize scored accounts by month: tier distribution and mean, median, minimum and maximum score."""
    scores = scorecard.select("report_month", "health_score")
    histogram = build_histogram(scores, ["report_month"], "health_score").filter(
        "health_score is not null"
    )
    account_count = F.sum("rows")
    tier_counts = {
        tier: coalesce_zero(F.sum(when(col("tier") == tier, col("rows"))))
        for tier in HEALTH_TIERS
    }
    statistics = {
        "avg": rounded_ratio(
            F.sum(col("health_score") * col("rows")), account_count, 3
        ),
        "median": histogram_median("health_score"),
        "min": F.min("health_score"),
        "max": F.max("health_score"),
    }
    return (
        histogram.withColumn("tier", health_tier("health_score"))
        .groupBy("report_month")
        .agg(
            account_count.alias("total_accounts"),
            *(count.alias(f"{tier}_accounts") for tier, count in tier_counts.items()),
            *(
                rounded_ratio(tier_counts[tier] * 100, account_count, 2).alias(
                    f"pct_{tier}"
                )
                for tier in (HEALTHY, AT_RISK, CRITICAL)
            ),
            *(
                value.cast("decimal(18,3)").alias(f"{name}_health_score")
                for name, value in statistics.items()
            ),
        )
    )

"""Checks for dates that extend the reporting range or fall outside their subscription or account lifetime."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, datediff, inline, lit, struct

from tallyfall.functions.frames import prepend_literal_columns, union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.operators.checks import ModelLookup


def find_date_violations(
    views: ModelLookup, as_of: date, raw_usage: DataFrame | None = None
) -> DataFrame:
    """Return one row per staging view, violated rule and record, with the date, limit and difference in days.

    Limits are inclusive, and a check passes if a date, account or subscription it needs is missing.
    If provided, ``raw_usage`` is used to detect skewed subscription keys, which avoids deduplicating twice.
    """

    def with_signup_date(model_name: str) -> DataFrame:
        signups = views("stg_accounts").select("account_id", "signup_date")
        return lookup_join(
            views(model_name),
            signups,
            ["account_id"],
            spread_by=views(model_name).columns[0],
        )

    def find_violations(model_name: str, df: DataFrame, *rules: Column) -> DataFrame:
        evaluated = df.select(
            inline(array(*rules)), col(views(model_name).columns[0]).alias("record_id")
        )
        columns = ["rule_name", "record_id", "found_date", "limit_date", "days_off"]
        return prepend_literal_columns(
            evaluated.filter("days_off > 0").select(*columns), model_name=model_name
        )

    lifetimes = views("stg_subscriptions").select(
        "subscription_id", "start_date", "end_date"
    )
    usage = lookup_join(
        views("stg_feature_usage"),
        lifetimes,
        ["subscription_id"],
        spread_by="usage_id",
        probe=raw_usage,
    )
    violations = [
        find_violations(
            "stg_subscriptions",
            with_signup_date("stg_subscriptions"),
            _not_after_rule("as_of", col("end_date"), lit(as_of)),
            _not_before_rule("start", col("end_date"), col("start_date")),
            _not_before_rule("signup", col("start_date"), col("signup_date")),
        ),
        find_violations(
            "stg_feature_usage",
            usage,
            _not_before_rule("start", col("usage_date"), col("start_date")),
            _not_after_rule("end", col("usage_date"), col("end_date")),
        ),
    ]
    for model_name, date_col in (
        ("stg_support_tickets", "submitted_at"),
        ("stg_churn_events", "churn_date"),
    ):
        signup_rule = _not_before_rule(
            "signup", col(date_col).cast("date"), col("signup_date")
        )
        violations.append(
            find_violations(model_name, with_signup_date(model_name), signup_rule)
        )
    return union_all(violations).distinct()


def _not_before_rule(limit_name: str, actual: Column, limit: Column) -> Column:
    return _rule_struct(f"before_{limit_name}", actual, limit, datediff(limit, actual))


def _not_after_rule(limit_name: str, actual: Column, limit: Column) -> Column:
    return _rule_struct(f"after_{limit_name}", actual, limit, datediff(actual, limit))


def _rule_struct(name: str, actual: Column, limit: Column, days_off: Column) -> Column:
    fields = {
        "rule_name": lit(name),
        "found_date": actual,
        "limit_date": limit,
        "days_off": days_off,
    }
    return struct(*(value.alias(field_name) for field_name, value in fields.items()))

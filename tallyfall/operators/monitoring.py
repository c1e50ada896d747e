"""Raw data monitoring: column profiles, freshness checks, daily load quality, and flag audits."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from tallyfall.functions.frames import is_true, create_small_dataframe, union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import coalesce_zero


def profile_columns(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, with one scan per model and one large shuffle."""
    column_metadata, value_dfs = [], []
    for model_name, model in models.items():
        cast_exprs = ", ".join(
            f"cast(`{column}` as string)" for column in model.columns
        )
        unpivoted = model.selectExpr(
            f"posexplode(array({cast_exprs})) as (offset, value)"
        )
        value_dfs.append(
            unpivoted.selectExpr(
                f"offset + {len(column_metadata)} as column_id", "value"
            )
        )
        for position, column in enumerate(model.columns, start=1):
            column_metadata.append((len(column_metadata), model_name, column, position))
    column_stats = (
        union_all(value_dfs)
        .groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    schema = "column_id int, model_name string, column_name string, column_position int"
    metadata_df = create_small_dataframe(
        column_stats.sparkSession, column_metadata, schema
    )
    return (
        metadata_df.join(column_stats, "column_id", "left").fillna(0).drop("column_id")
    )


def check_freshness(
    source: DataFrame,
    date_column: str,
    as_of: date,
    pass_days: int = 1,
    warn_days: int = 7,
) -> DataFrame:
    """Return one row with the age and freshness status of the latest record dated on or before ``as_of``."""
    record_date = col(date_column).cast("date")
    age = col("age_days")
    return (
        source.agg(
            count("*").alias("row_count"),
            count_if(record_date > as_of).alias("future_rows"),
            F.max(when(record_date <= as_of, record_date)).alias("newest_date"),
        )
        .withColumn("age_days", datediff(lit(as_of), "newest_date"))
        .withColumn(
            "status",
            when(age <= pass_days, "pass")
            .when(age <= warn_days, "warn")
            .otherwise("error"),
        )
    )


def get_first_load_dates(source: DataFrame, id_column: str) -> DataFrame:
    """Return the earliest ``load_date`` for each id."""
    return source.groupBy(id_column).agg(
        F.min("loaded_at").cast("date").alias("load_date")
    )


def compute_load_quality(
    source: DataFrame, first_seen: DataFrame, foreign_key: str, parent: DataFrame
) -> DataFrame:
    """Count loaded rows, rows with a previously seen id, and null or orphaned foreign keys per load date.

    ``first_seen`` is the output of ``get_first_load_dates``, restricted to the load dates in ``source``.
    """
    loads = source.select(foreign_key, col("loaded_at").cast("date").alias("load_date"))
    parent_keys = parent.select(foreign_key, lit(True).alias("is_known"))
    # Pre-aggregate to one row per parent and day so that hot keys do not skew the join.
    counts_by_parent = (
        loads.groupBy(foreign_key, "load_date")
        .count()
        .join(parent_keys, foreign_key, "left")
    )
    has_foreign_key = col(foreign_key).isNotNull()
    row_count = col("count")
    partial_counts = [
        first_seen.select("load_date", lit(1).alias("new_ids")),
        counts_by_parent.select(
            "load_date",
            "count",
            when(~has_foreign_key, row_count).alias("without_parent"),
            when(has_foreign_key & col("is_known").isNull(), row_count).alias(
                "unknown_parent"
            ),
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("rows_loaded"),
            (F.sum("count") - count("new_ids")).alias("repeated_rows"),
            coalesce_zero(F.sum("without_parent")).alias("null_references"),
            coalesce_zero(F.sum("unknown_parent")).alias("unknown_references"),
        )
    )


def audit_churn_flags(
    churn_events: DataFrame, subscriptions: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Validate each churn event's upgrade, downgrade and reactivation flags against the account's history.

    Events and plan changes are aggregated into one timeline with a row per account and day, which avoids
    joining events to subscriptions.
    """
    flag_columns = {
        "had_upgrade": "preceding_upgrade_flag",
        "had_downgrade": "preceding_downgrade_flag",
        "churned_before": "is_reactivation",
    }
    keys = ["account_id", "churn_date"]
    events = churn_events.dropna(subset=keys).select(
        "churn_event_id", *keys, *flag_columns.values()
    )
    plan_changes = subscriptions.filter("upgrade_flag or downgrade_flag").selectExpr(
        "account_id",
        "start_date as churn_date",
        "upgrade_flag as upgraded",
        "downgrade_flag as downgraded",
    )
    timeline = (
        union_all(
            [
                plan_changes.dropna(subset=keys),
                events.selectExpr(*keys, "true as churned"),
            ]
        )
        .groupBy(*keys)
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("upgraded", "downgraded", "churned")
            )
        )
    )
    running_window = (
        Window.partitionBy("account_id")
        .orderBy("churn_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def occurred_within_lookback(flag: str) -> Column:
        last_event_date = F.max(when(col(flag), col("churn_date"))).over(running_window)
        return is_true(datediff("churn_date", last_event_date) <= lookback_days)

    history = timeline.select(
        *keys,
        "churned",
        occurred_within_lookback("upgraded").alias("had_upgrade"),
        occurred_within_lookback("downgraded").alias("had_downgrade"),
        (count("churned").over(running_window) > 1).alias("churned_before"),
    ).filter("churned")
    flags_agree = array(*flag_columns) == array(*map(is_true, flag_columns.values()))
    audited = lookup_join(
        events.distinct(), history, keys, spread_by="churn_event_id", probe=events
    )
    return audited.select(
        "churn_event_id", *keys, *flag_columns, flags_agree.alias("flags_agree")
    )

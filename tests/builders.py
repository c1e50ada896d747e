"""Test data builders. Dates, timestamps and amounts may be strings; omitted columns get neutral defaults."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyfall.plans.models import Models
from tallyfall.queries.defaults import AS_OF
from tallyfall.sources.raw import FrameSources
from tallyfall.sources.schemas import SOURCE_NAMES, STORED_COLUMNS

DEFAULT_LOADED_AT = "2024-07-01 06:00"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def account(account_id, signup_date="2023-12-01", **overrides) -> dict:
    return {
        "account_id": account_id,
        "signup_date": signup_date,
        "industry": "FinTech",
        **overrides,
    }


def subscription(
    subscription_id, account_id, start_date, end_date=None, mrr_amount=100, **overrides
) -> dict:
    term = {"start_date": start_date, "end_date": end_date, "mrr_amount": mrr_amount}
    defaults = {"plan_tier": "Pro", "seats": 1, "is_trial": False}
    return {
        "subscription_id": subscription_id,
        "account_id": account_id,
        **term,
        **defaults,
        **overrides,
    }


def update(
    update_id, updated_at, state: dict, loaded_at=DEFAULT_LOADED_AT, **changes
) -> dict:
    return {
        "update_id": update_id,
        "updated_at": updated_at,
        "loaded_at": loaded_at,
        **state,
        **changes,
    }


def usage(
    usage_id, subscription_id, usage_date, usage_count=10, error_count=0, **overrides
) -> dict:
    counts = {
        "usage_date": usage_date,
        "usage_count": usage_count,
        "error_count": error_count,
    }
    return {
        "usage_id": usage_id,
        "subscription_id": subscription_id,
        **counts,
        "loaded_at": DEFAULT_LOADED_AT,
        **overrides,
    }


def ticket(
    ticket_id,
    account_id,
    submitted_at,
    hours=1,
    rating=None,
    escalated=False,
    **overrides,
) -> dict:
    outcome = {
        "resolution_time_hours": hours,
        "satisfaction_score": rating,
        "escalation_flag": escalated,
    }
    base_fields = {
        "ticket_id": ticket_id,
        "account_id": account_id,
        "submitted_at": submitted_at,
    }
    return {**base_fields, **outcome, "loaded_at": DEFAULT_LOADED_AT, **overrides}


def churn(churn_event_id, account_id, churn_date, **overrides) -> dict:
    base_fields = {
        "churn_event_id": churn_event_id,
        "account_id": account_id,
        "churn_date": churn_date,
    }
    return {
        **base_fields,
        "is_reactivation": False,
        "loaded_at": DEFAULT_LOADED_AT,
        **overrides,
    }


def make_arrow_table(source: str, records: list[dict]) -> pa.Table:
    columns = STORED_COLUMNS[source]
    assert all(record.keys() <= columns.keys() for record in records)
    return pa.table(
        {
            name: pa.array(
                [_cast_value(record.get(name), dtype) for record in records],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def make_source_df(spark: SparkSession, source: str, records: list[dict]) -> DataFrame:
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in STORED_COLUMNS[source].items()
    )
    return spark.createDataFrame(make_arrow_table(source, records), schema)


def make_models(
    spark: SparkSession, as_of: date = AS_OF, **tables: list[dict]
) -> Models:
    return Models(
        FrameSources(
            {
                name: make_source_df(spark, name, tables.get(name, []))
                for name in SOURCE_NAMES
            }
        ),
        as_of,
    )


def write_sources(output_dir: Path, **tables: list[dict]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name in STORED_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (scalars if one column is given), converting dates to strings and decimals to floats."""
    rows = [
        tuple(map(_decimal_to_float, row))
        for row in df.select(*columns or "*").collect()
    ]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert Counter(actual.collect()) == Counter(expected.collect())


def _cast_value(value, dtype: str):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value


def _decimal_to_float(value):
    if isinstance(value, date):
        return str(value)
    return float(value) if isinstance(value, Decimal) else value

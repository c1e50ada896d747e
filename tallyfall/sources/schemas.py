"""Raw table schemas as ordered column names and types. The first column of each table is its record ID."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Schemas of the five business sources, as they appear in CSV exports and in the models.
RECORD_COLUMNS: Mapping[str, Columns] = {
    "accounts": {
        "account_id": "string",
        "account_name": "string",
        "industry": "string",
        "country": "string",
        "signup_date": "date",
        "referral_source": "string",
        "plan_tier": "string",
        "seats": "int",
        "is_trial": "boolean",
        "churn_flag": "boolean",
    },
    "subscriptions": {
        "subscription_id": "string",
        "account_id": "string",
        "start_date": "date",
        "end_date": "date",
        "plan_tier": "string",
        "seats": "int",
        "mrr_amount": "decimal(18,2)",
        "arr_amount": "decimal(18,2)",
        "is_trial": "boolean",
        "upgrade_flag": "boolean",
        "downgrade_flag": "boolean",
        "churn_flag": "boolean",
        "billing_frequency": "string",
        "auto_renew_flag": "boolean",
    },
    "feature_usage": {
        "usage_id": "string",
        "subscription_id": "string",
        "usage_date": "date",
        "feature_name": "string",
        "usage_count": "int",
        "usage_duration_secs": "int",
        "error_count": "int",
        "is_beta_feature": "boolean",
    },
    "support_tickets": {
        "ticket_id": "string",
        "account_id": "string",
        "submitted_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "resolution_time_hours": "decimal(10,2)",
        "priority": "string",
        "first_response_time_minutes": "int",
        "satisfaction_score": "decimal(3,1)",
        "escalation_flag": "boolean",
    },
    "churn_events": {
        "churn_event_id": "string",
        "account_id": "string",
        "churn_date": "date",
        "reason_code": "string",
        "refund_amount_usd": "decimal(18,2)",
        "preceding_upgrade_flag": "boolean",
        "preceding_downgrade_flag": "boolean",
        "is_reactivation": "boolean",
        "feedback_text": "string",
    },
}

SOURCE_NAMES = tuple(RECORD_COLUMNS)

_LOADED_AT = {"loaded_at": "timestamp_ntz"}

# Schemas of all tables as stored by the loader. Event feeds include a load timestamp.
STORED_COLUMNS: Mapping[str, Columns] = {
    "accounts": RECORD_COLUMNS["accounts"],
    "subscriptions": RECORD_COLUMNS["subscriptions"],
    "feature_usage": {**RECORD_COLUMNS["feature_usage"], **_LOADED_AT},
    "support_tickets": {**RECORD_COLUMNS["support_tickets"], **_LOADED_AT},
    "churn_events": {**RECORD_COLUMNS["churn_events"], **_LOADED_AT},
    "subscription_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        **RECORD_COLUMNS["subscriptions"],
        **_LOADED_AT,
    },
    "csv_lines": {
        "line_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
}


def get_id_column(source: str) -> str:
    """Return the name of a source's record ID column."""
    return next(iter(STORED_COLUMNS[source]))


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())

"""Summary statistics for a warehouse's SQL views, used to validate a release."""

from pyspark.sql import DataFrame

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.functions.numbers import MONEY_TYPE
from tallyfall.plans.catalog import MODELS
from tallyfall.plans.warehouse import Warehouse

# Candidate revenue columns. Each model has at most one of these.
_MRR_COLUMNS = ("mrr_amount", "current_total_mrr", "mrr_change", "ending_mrr")


def describe_sql_names(warehouse: Warehouse) -> DataFrame:
    """Return the row count, total MRR and latest month of each model's SQL view, evaluated at call time."""
    spark = warehouse.spark

    def build_summary_query(view_name: str) -> str:
        columns = spark.table(view_name).columns
        mrr_expr = next(
            (column for column in _MRR_COLUMNS if column in columns), "null"
        )
        month_expr = "report_month" if "report_month" in columns else "date(null)"
        return f"select '{view_name}', count(*), cast(sum({mrr_expr}) as {MONEY_TYPE}), max({month_expr}) from {view_name}"

    rows = spark.sql(
        " union all ".join(
            build_summary_query(warehouse.sql_name(name)) for name in MODELS
        )
    ).collect()
    return create_small_dataframe(
        spark,
        rows,
        f"sql_name string, row_count bigint, mrr_total {MONEY_TYPE}, last_month date",
    )

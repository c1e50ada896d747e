"""Permissive loader for CSV exports delivered as a table of lines. Invalid lines are quarantined."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    when,
)

from tallyfall.functions.frames import cached, union_all
from tallyfall.functions.joins import lookup_join
from tallyfall.session import run_in_parallel
from tallyfall.sources.csv_fields import CSV_OPTIONS, has_cast_failure, cast_record
from tallyfall.sources.schemas import (
    RECORD_COLUMNS,
    SOURCE_NAMES,
    to_ddl,
    get_id_column,
)
from tallyfall.sources.tables import Table

STATUS_LOADED = "loaded"

_FILE_KEY = ["source_name", "file_name"]
_LINEAGE_COLUMNS = ("line_id", *_FILE_KEY, "line_no")

# Spark's parser fails the whole job, even in permissive mode, on a line with more fields than this.
_MAX_FIELDS = 20_480


def parse_lines(lines_df: DataFrame, source: str) -> DataFrame:
    """Parse a source's non-header lines, adding a typed ``record`` and a ``status`` to each.

    The status is ``blank``, ``field_count``, ``bad_value`` or ``loaded``, whichever applies first.
    """
    columns = RECORD_COLUMNS[source]
    # All fields are read as strings, so only a wrong field count can mark a line as corrupt.
    string_schema = to_ddl(dict.fromkeys([*columns, "miscounted"], "string"))
    delimiter_count = regexp_count(regexp_replace("line_text", '"[^"]*"', ""), lit(","))
    fields = when(
        (octet_length("line_text") < _MAX_FIELDS) | (delimiter_count < _MAX_FIELDS),
        from_csv(
            "line_text",
            string_schema,
            {**CSV_OPTIONS, "columnNameOfCorruptRecord": "miscounted"},
        ),
    )
    status = (
        when(expr("line_text is null or line_text = ''"), "blank")
        .when(expr("fields is null or fields.miscounted is not null"), "field_count")
        .when(has_cast_failure("fields", "record", columns), "bad_value")
        .otherwise(STATUS_LOADED)
    )
    return (
        lines_df.filter((col("source_name") == source) & (col("line_no") != 1))
        .withColumn("fields", fields)
        .withColumn("record", cast_record("fields", columns))
        .select(*_LINEAGE_COLUMNS, "line_text", "record", status.alias("status"))
    )


class CsvLineLoader:
    """Maintains a typed raw table per source and one table of rejected lines under ``<root>/raw``."""

    def __init__(
        self, spark: SparkSession, root: str, sources: Sequence[str] = SOURCE_NAMES
    ) -> None:
        self.spark = spark
        self.sources = sources
        self._raw = {source: Table(spark, f"{root}/raw/{source}") for source in sources}
        self._rejected = Table(spark, f"{root}/raw/rejected_lines")

    def load(self, lines_df: DataFrame) -> None:
        """Load new files. Each table skips files it already contains, so an interrupted load can be rerun."""
        unknown_source_df = lines_df.filter(
            ~col("source_name").isin(*SOURCE_NAMES) & (col("line_no") != 1)
        )
        with ExitStack() as stack:
            parsed_dfs = {
                source: stack.enter_context(
                    cached(parse_lines(_filter_to_new_files(lines_df, table), source))
                )
                for source, table in self._raw.items()
            }
            status_df = union_all(
                [
                    unknown_source_df.withColumn("status", lit("unknown_source")),
                    *map(_get_line_statuses, parsed_dfs.values()),
                ]
            )
            rejected_df = status_df.filter(
                col("status") != STATUS_LOADED
            ).withColumnRenamed("status", "reason")
            self._rejected.append(_filter_to_new_files(rejected_df, self._rejected))
            # Write the raw tables last: a file they contain counts as processed and is not parsed again.
            run_in_parallel(
                self.spark,
                lambda source: self._raw[source].append(
                    _get_loaded_records(parsed_dfs[source])
                ),
                parsed_dfs,
            )

    def read(self, name: str) -> DataFrame:
        """Read a source's loaded records with its declared schema."""
        return self._raw[name].read().drop(*_LINEAGE_COLUMNS)

    def fingerprint(self) -> str:
        """Return a fingerprint of the raw table versions, which changes with every load."""
        return ",".join(
            f"{table.path}@{table.version()}" for table in self._raw.values()
        )

    def as_sql(self, name: str) -> str | None:
        """Return a SQL query for a source's records loaded so far, or None if this loader does not manage it."""
        return self._raw[name].as_sql() if name in self._raw else None

    def rejected_lines(self) -> DataFrame:
        """Return all rejected lines with their source, file, line number, text and rejection reason."""
        return self._rejected.read()

    def receipts(self) -> DataFrame:
        """Return the load status of each line, with audit metrics for loaded records."""
        rejected_df = self.rejected_lines().selectExpr(
            "line_id", "source_name", "reason as status"
        )
        return union_all([*map(self._receipts_of_loaded, self.sources), rejected_df])

    def _receipts_of_loaded(self, source: str) -> DataFrame:
        columns = RECORD_COLUMNS[source]
        string_columns = [name for name, dtype in columns.items() if dtype == "string"]
        null_count_sql = " + ".join(f"int({name} is null)" for name in columns)
        return (
            self._raw[source]
            .read()
            .select(
                "line_id",
                "source_name",
                lit(STATUS_LOADED).alias("status"),
                col(get_id_column(source)).alias("record_id"),
                expr(null_count_sql).alias("null_fields"),
                length(concat_ws("", *string_columns)).alias("text_chars"),
            )
        )


def _get_line_statuses(parsed: DataFrame) -> DataFrame:
    return parsed.drop("record")


def _get_loaded_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == STATUS_LOADED).select(
        "record.*", *_LINEAGE_COLUMNS
    )


def _filter_to_new_files(lines_df: DataFrame, table: Table) -> DataFrame:
    if not table.exists():
        return lines_df
    return lookup_join(
        lines_df,
        table.read().select(*_FILE_KEY).distinct(),
        _FILE_KEY,
        "left_anti",
        spread_by="line_id",
    )

"""Tests for source readers and CSV ingestion. All malformed lines and edge-case strings here are synthetic."""

import csv
import random
import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyfall.plans.warehouse import Warehouse
from tallyfall.queries import loading
from tallyfall.queries.definitions import load_sql_definition
from tallyfall.sources.csv_folders import export_csv, load_csv, read_csv
from tallyfall.sources.csv_lines import CsvLineLoader, parse_lines
from tallyfall.sources.raw import MissingColumnsError, ParquetSources
from tallyfall.sources.schemas import RECORD_COLUMNS, SOURCE_NAMES
from tallyfall.sources.tables import Table
from tests.builders import (
    make_arrow_table,
    assert_same_rows,
    churn,
    make_source_df,
    values,
    write_sources,
)
from tests.duck import assert_matches_sql
from tests.faults import stop_before_commit_of

TICKET_HEADER = ",".join(RECORD_COLUMNS["support_tickets"])
VALID_TICKET_LINE = "t1,a1,2024-02-29 23:59:59,,1.5,low,3,4.0,TRUE"

TICKET_LINES = {
    VALID_TICKET_LINE: "loaded",
    '"t1","a,""1""\\","2024-01-01 00:00:00","","-.5"," NULL ","+3","99.90","fAlSe"': "loaded",
    ",,,,,,,,": "loaded",
    "#t1,NA,,,,,,,": "loaded",
    "": "blank",
    None: "blank",
    " ": "field_count",
    ",,,,,,,": "field_count",
    ",,,,,,,,,": "field_count",
    "," * 50_000: "field_count",
    "t1,a1,not a time": "field_count",
    TICKET_HEADER: "bad_value",
    ",,2023-02-29 00:00:00,,,,,,": "bad_value",
    ",,2024-01-01 24:00:00,,,,,,": "bad_value",
    ",,2024-01-01,,,,,,": "bad_value",
    ",,2024-01-01T00:00:00,,,,,,": "bad_value",
    ",,,,1.005,,,,": "bad_value",
    ",,,,1e2,,,,": "bad_value",
    ",,,,.,,,,": "bad_value",
    ",,,,,,2147483648,,": "bad_value",
    ",,,,,, 3,,": "bad_value",
    ",,,,,,3.5,,": "bad_value",
    ",,,,,,,100.0,": "bad_value",
    ",,,,,,,,yes": "bad_value",
}


def make_csv_lines_df(spark, file_name, lines, id_offset=0):
    file_metadata = {"source_name": "support_tickets", "file_name": file_name}
    records = [
        {
            "line_id": id_offset + line_no,
            **file_metadata,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([TICKET_HEADER, *lines], start=1)
    ]
    return make_source_df(spark, "csv_lines", records)


def reference_parse_line(source: str, text: str | None) -> tuple[str, dict | None]:
    """Parse a line with the standard library CSV reader and return its status and record."""
    columns = RECORD_COLUMNS[source]
    if not text:
        return "blank", None
    fields = next(csv.reader([text]))
    if len(fields) != len(columns):
        return "field_count", None
    try:
        return "loaded", {
            name: parse_field(field, columns[name])
            for name, field in zip(columns, fields, strict=True)
        }
    except (KeyError, ValueError):
        return "bad_value", None


def parse_field(field: str, data_type: str):
    if not field or data_type == "string":
        return field or None
    if data_type == "boolean":
        return {"true": True, "false": False}[field.lower()]
    if data_type == "date":
        return datetime.strptime(field, "%Y-%m-%d").date()
    if data_type == "timestamp_ntz":
        return datetime.strptime(field, "%Y-%m-%d %H:%M:%S")
    if not re.fullmatch(r"-?\d+(\.\d\d?)?", field) or (
        data_type == "int" and int(field) >= 2**31
    ):
        raise ValueError(field)
    return int(field) if data_type == "int" else Decimal(field)


@pytest.fixture(scope="module")
def sample_lines(data_dir):
    lines = pq.read_table(data_dir / "sf0.01" / "csv_lines.parquet").to_pylist()
    return [
        (line, *reference_parse_line(line["source_name"], line["line_text"]))
        for line in lines
        if line["line_no"] > 1
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    pq.write_table(
        make_arrow_table("accounts", []).drop_columns("country"),
        tmp_path / "accounts.parquet",
    )
    with pytest.raises(MissingColumnsError, match="accounts.parquet lacks .* country"):
        ParquetSources(spark, str(tmp_path)).read("accounts")


def test_each_line_gets_first_matching_status(spark):
    parsed_rows = parse_lines(
        make_csv_lines_df(spark, "a.csv", TICKET_LINES), "support_tickets"
    ).collect()
    assert {row["line_text"]: row["status"] for row in parsed_rows} == TICKET_LINES
    quoted_record = next(row["record"] for row in parsed_rows if row["line_no"] == 3)
    assert quoted_record == (
        "t1",
        'a,"1"\\',
        datetime(2024, 1, 1),
        None,
        Decimal("-0.5"),
        " NULL ",
        3,
        Decimal("99.9"),
        False,
    )


def test_load_audit_rows_match_reference_parser(spark, data_dir, sample_lines):
    expected = []
    for line, status, record in sample_lines:
        record_summary = (None, None, None)
        if record:
            fields = list(record.values())
            record_summary = (
                fields[0],
                fields.count(None),
                sum(len(field) for field in fields if isinstance(field, str)),
            )
        expected.append((line["line_id"], line["source_name"], status, *record_summary))
    assert values(loading.load_csv_sources(spark, str(data_dir / "sf0.01"))) == sorted(
        expected
    )


def test_mrr_summary_from_csv_matches_summary_of_parsed_records(
    spark, data_dir, sample_lines, tmp_path
):
    records = {
        name: [
            record
            for line, _, record in sample_lines
            if record and line["source_name"] == name
        ]
        for name in SOURCE_NAMES
    }
    summary_df = loading.csv_to_mrr_summary(
        spark, str(data_dir / "sf0.01"), output_dir=str(tmp_path / "out")
    )
    assert_matches_sql(
        summary_df,
        load_sql_definition("reporting_mrr_summary"),
        write_sources(tmp_path / "in", **records),
    )
    check_results_df = Warehouse(spark, str(tmp_path / "out")).check_results().read()
    assert values(check_results_df, "check_name", "status") == [
        ("no_negative_mrr", "pass"),
        ("waterfall_balances", "pass"),
    ]


def test_file_is_loaded_exactly_once_despite_interruption(spark, tmp_path):
    loader = CsvLineLoader(spark, str(tmp_path), ["support_tickets"])
    first_file_df = make_csv_lines_df(
        spark, "a.csv", [VALID_TICKET_LINE, VALID_TICKET_LINE, "short"]
    )
    all_files_df = first_file_df.union(
        make_csv_lines_df(spark, "b.csv", [VALID_TICKET_LINE, ""], 10)
    ).union(make_csv_lines_df(spark, "c.csv", ["x"], 20))
    loader.load(first_file_df)
    with stop_before_commit_of("raw/support_tickets"):
        loader.load(all_files_df)
    loader.load(all_files_df)
    loader.load(all_files_df)
    assert loader.read("support_tickets").count() == 3
    assert values(
        loader.rejected_lines(), "file_name", "line_no", "line_text", "reason"
    ) == [
        ("a.csv", 4, "short", "field_count"),
        ("b.csv", 3, "", "blank"),
        ("c.csv", 2, "x", "field_count"),
    ]


def test_lines_from_unknown_source_are_rejected(spark, tmp_path):
    loader = CsvLineLoader(spark, str(tmp_path), ["accounts"])
    loader.load(
        make_csv_lines_df(spark, "a.csv", [VALID_TICKET_LINE]).replace(
            "support_tickets", "invoices"
        )
    )
    assert values(loader.receipts()) == [
        (2, "invoices", "unknown_source", None, None, None)
    ]


def test_csv_round_trip_preserves_all_sources(spark, messy_dir, tmp_path):
    loading.csv_round_trip(spark, messy_dir, output_dir=str(tmp_path))
    for name in SOURCE_NAMES:
        original_df = ParquetSources(spark, messy_dir).read(name).drop("loaded_at")
        assert_same_rows(Table(spark, tmp_path / "raw" / name).read(), original_df)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(4)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\0",
        "\ufeff",
        "😀",
        "NULL",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(6000)]
    texts += [None, 'long "text", ' * 20_000]
    events = [
        churn(text, text, "0001-01-01", refund_amount_usd="-0.10", feedback_text=text)
        for text in texts
    ]
    original_df = make_source_df(spark, "churn_events", events).drop("loaded_at")
    export_csv(original_df, "churn_events", str(tmp_path / "csv"), rows_per_file=500)
    assert_same_rows(
        read_csv(spark, "churn_events", str(tmp_path / "csv")), original_df
    )


def test_reads_csv_with_bom_and_crlf_line_endings(spark, tmp_path):
    csv_path = tmp_path / "tickets.csv"
    csv_path.write_bytes(
        f"{TICKET_HEADER}\r\n{VALID_TICKET_LINE}\r\n".encode("utf-8-sig")
    )
    tickets_df = read_csv(spark, "support_tickets", str(csv_path), line_ending="\r\n")
    assert values(tickets_df, "ticket_id", "escalation_flag") == [("t1", True)]


@pytest.mark.parametrize(
    "content",
    [
        f"{TICKET_HEADER.replace('priority', 'urgency')}\n{VALID_TICKET_LINE}\n",
        f"{TICKET_HEADER.replace('priority', 'urgency')}\n",
        f"{TICKET_HEADER}\n{VALID_TICKET_LINE},surplus\n",
        f"{TICKET_HEADER}\nt1,a1\n",
        f"{TICKET_HEADER}\n{VALID_TICKET_LINE.replace('TRUE', 'maybe')}\n",
        f"{TICKET_HEADER}\n{TICKET_HEADER}\n",
    ],
)
def test_malformed_file_fails_load_and_leaves_table_unchanged(spark, tmp_path, content):
    table = Table(spark, tmp_path / "table")
    csv_path = tmp_path / "tickets.csv"
    csv_path.write_text(f"{TICKET_HEADER}\n{VALID_TICKET_LINE}\n")
    load_csv("support_tickets", str(csv_path), table)
    csv_path.write_text(content)
    with pytest.raises(Exception, match="(?i)malformed|header"):
        load_csv("support_tickets", str(csv_path), table)
    assert values(table.read(), "ticket_id", "escalation_flag") == [("t1", True)]

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.sources.folders import ConcurrentWriteError, Folder, Journal
from tallyfall.sources.keyed_logs import KeyedLog
from tallyfall.sources.scratch import materialize, new_scratch_dir
from tallyfall.sources.tables import Table, TableNotFoundError
from tests.builders import values
from tests.faults import stop_before_commit_of

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "id string, amount int")


def make_monthly_amounts_df(spark, *rows):
    return create_small_dataframe(spark, rows, "month date, amount int")


def test_reading_uncommitted_table_raises_not_found(spark, tmp_path):
    table = Table(spark, tmp_path / "sales")
    with stop_before_commit_of("sales"):
        table.replace(pairs(spark, ("a", 1)))
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_failed_write_preserves_previous_rows_and_metadata(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(pairs(spark, ("a", 1)), load=1)
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), 'x') as id"),
            load=2,
        )
    assert (values(table.read()), table.notes()) == ([("a", 1)], {"load": 1})


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(pairs(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", col("amount") + 1))
    assert (values(snapshot_df), values(table.read())) == ([("a", 1)], [("a", 2)])
    assert len(table.unused_folders()) == 1


def test_keyed_log_returns_latest_row_per_key_in_dataframe_sql_and_copy(
    spark, tmp_path
):
    def open_log(name):
        return KeyedLog(spark, tmp_path / name, ["id"], present="amount is not null")

    log = open_log("a log")
    log.append(pairs(spark, ("a", 1), ("b", 2), ("c", 3), ("e", 6), (None, 4)))
    log.append(pairs(spark, ("a", 10), ("b", None), ("d", 5), ("e", None), (None, 40)))
    with stop_before_commit_of("a log"):
        log.append(pairs(spark, ("c", 999)))
    log.append(pairs(spark, ("a", 100), ("b", 20)), load=3)
    log.append(pairs(spark))
    shutil.copytree(tmp_path / "a log", tmp_path / "copy")
    copied_df = open_log("copy").read()
    open_log("copy").compact()
    assert open_log("copy").entries().count() == 6
    for df in (log.read(), spark.sql(log.as_sql()), copied_df, open_log("copy").read()):
        assert values(df) == [("a", 100), ("b", 20), ("c", 3), ("d", 5), (None, 40)]
    assert values(log.read(for_keys=pairs(spark, ("a", 0), ("e", 0), (None, 0)))) == [
        ("a", 100),
        (None, 40),
    ]
    assert log.notes() == {"load": 3}


def test_small_appends_are_compacted_without_rewriting_base_segment(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    log = KeyedLog(session, tmp_path, ["id"])
    log.append(session.range(10_000).selectExpr("id", "0 as amount"))
    base_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for i in range(100):
        log.append(
            create_small_dataframe(session, [(i % 60, i)], "id bigint, amount int")
        )

    assert log.read().selectExpr("count(*)", "sum(amount)").head() == (
        10_000,
        sum(range(40, 100)),
    )
    assert base_mtimes == {path: path.stat().st_mtime_ns for path in base_mtimes}
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        <= 10_000 + 2 * 100
    )
    assert (
        len(list(tmp_path.glob("data/segment=*"))) - len(log.unused_folders())
        == 1 + 6 + 4
    )


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by="month")
    table.replace(
        make_monthly_amounts_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3))
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    table.replace_partitions(
        [FEBRUARY], make_monthly_amounts_df(spark, (FEBRUARY, 20), (JANUARY, 99))
    )
    assert values(table.read(), "amount") == [1, 3, 20]
    table.replace_partitions([None], make_monthly_amounts_df(spark))
    assert (
        values(table.read(), "amount")
        == values(spark.sql(table.as_sql()), "amount")
        == [1, 20]
    )
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_partition_filter_prunes_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by="month")
    table.replace(make_monthly_amounts_df(spark, (JANUARY, 1), (FEBRUARY, 2)))
    # Corrupt the January file so the read fails unless that partition is pruned.
    next(tmp_path.rglob("month=2024-01-01/*.parquet")).write_bytes(b"not parquet")
    assert values(table.read().filter(col("month") == FEBRUARY), "amount") == [2]


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        journal.add(1, {"writer": "second"})
    assert journal.last() == (1, {"writer": "first"})


def test_journal_finds_latest_entry_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "last_name")
    monkeypatch.delattr(Folder, "names")
    journal = Journal(spark, str(tmp_path))
    for version in range(1, 20):
        journal.add(version, {"entry": version})
        assert (
            Journal(spark, str(tmp_path)).last()
            == journal.last()
            == (version, {"entry": version})
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )

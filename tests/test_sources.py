"""Tests for reads and writes: schema enforcement, lossless round trips and atomic commits."""

from __future__ import annotations

import json
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.sources.csv_files import export_csv, load_csv, read_exported_csv
from marketlens.sources.report_store import ReportStore
from marketlens.sources.run_log import RunLog
from marketlens.sources.schemas import table_schema
from marketlens.sources.stored_table import StoredTable
from marketlens.sources.tables import SourceError, Tables, load_table
from marketlens.sources.versions import VersionedFolder, VersionError
from tests.helpers import sort_rows, collect_rows, stored_frame

TODAY = date(2026, 7, 14)


@pytest.fixture
def frame(spark, tmp_path):
    return lambda schema, records: stored_frame(spark, tmp_path, schema, records)


def test_load_table_error_names_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="inv_final_stock is missing"):
        load_table(spark, str(tmp_path), "inv_final_stock")
    pq.write_table(
        pa.table({"id": [1], "sku": ["A"]}), tmp_path / "inv_final_stock.parquet"
    )
    with pytest.raises(
        SourceError, match="columns: stock, warehouse_name, warehouse_location"
    ):
        load_table(spark, str(tmp_path), "inv_final_stock")


def test_columns_are_cast_to_declared_schema(spark, tmp_path):
    raw_columns = {
        "extra": [0, 0],
        "stock": ["7", "many"],
        "id": pa.array([1, 2], pa.int32()),
        "sku": [10, 11],
        "warehouse_name": ["w", "w"],
        "warehouse_location": ["UK", "UK"],
    }
    pq.write_table(pa.table(raw_columns), tmp_path / "inv_final_stock.parquet")
    tables = Tables(spark, str(tmp_path))
    assert tables.inv_final_stock.schema == table_schema("inv_final_stock")
    tables.register_views()
    assert collect_rows(spark.sql("SELECT sku, stock FROM inv_final_stock")) == [
        ("10", 7),
        ("11", None),
    ]


def test_csv_export_round_trips_arbitrary_text(spark, frame, tmp_path):
    tokens = ["", " ", "a", '"', ",", "\\", "\n", "\r", "\t", "#", "\0", "😀", "\\N"]
    texts = [
        None,
        "long " * 50_000,
        *{"".join(chars) for chars in product(tokens, repeat=3)},
    ]
    records = [(text, index, text) for index, text in enumerate(texts)]
    df = frame("first string, id int, last string", records)
    export_csv(df, f"{tmp_path}/out")
    assert collect_rows(
        read_exported_csv(spark, f"{tmp_path}/out", df.schema)
    ) == sort_rows(records)


def test_csv_export_fails_if_path_exists(frame, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_csv(frame("id int", [(1,)]), str(tmp_path))


def test_load_csv_casts_types_applies_defaults_and_validates_rows(
    spark, frame, tmp_path
):
    # Synthetic input with one example of each validation error.
    lines = ["id,day,note", '1,2026-07-01," a ""b"" "', '2,2026-07-01,""']
    lines += ["3,,x", "4,soon,x", "5,x"]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    schema = frame("id int, day date, note string", []).schema
    loaded_df = load_csv(
        spark, f"{tmp_path}/in.csv", schema, {"note": "none"}, required=["day"]
    )
    assert [(row.id, row.note, row.rejection) for row in loaded_df.collect()] == [
        (1, ' a "b" ', None),
        (2, "none", None),
        (3, "x", "day is missing"),
        (4, "x", "day is no date"),
        (5, "none", "wrong number of fields; day is no date"),
    ]


def test_load_csv_fails_on_header_mismatch(spark, frame, tmp_path):
    (tmp_path / "in.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        load_csv(
            spark, f"{tmp_path}/in.csv", frame("a int, b int", []).schema
        ).collect()


def test_reports_are_partitioned_by_currency_and_preserve_edge_case_values(
    spark, frame, tmp_path
):
    records = [
        ("GBP", 1),
        (None, 2),
        ("", 3),
        ("a/b=c", 4),
        ("007", 5),
        ("UNSPECIFIED", 6),
    ]
    store = ReportStore(spark, f"{tmp_path}/store")
    staged = store.stage(frame("ccy string, rank int", records), TODAY)
    assert staged.row_count == 6 and "report" not in ReportStore(spark, store.root)

    store.publish({"report": staged}, TODAY)
    assert collect_rows(
        ReportStore(spark, store.root).read("report"), "ccy rank"
    ) == sort_rows(records)
    (gbp_file,) = Path(store.root).glob("data/*/currency=GBP/*.json")
    assert json.loads(gbp_file.read_text()) == {
        "ccy": "GBP",
        "rank": 1,
        "generated_on": "2026-07-14",
    }


def test_successive_rollbacks_skip_reverted_versions(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))

    def commit(name):
        versions.commit(versions.live(), {}, {"name": name})

    for name in ("first", "second", "bad"):
        commit(name)
    assert versions.roll_back().info == {"name": "second"}
    commit("fixed")
    assert [versions.roll_back().info["name"] for _ in range(2)] == ["second", "first"]
    with pytest.raises(VersionError, match="no earlier version"):
        versions.roll_back()


def test_stale_writer_fails_with_version_conflict(spark, frame, tmp_path):
    first_writer, stale_writer = (
        StoredTable(spark, f"{tmp_path}/t", "part", "k") for _ in range(2)
    )
    first_writer.replace(frame("k int", [(1,)]))
    with pytest.raises(VersionError, match="another run"):
        stale_writer.replace(frame("k int", [(2,)]))
    assert collect_rows(StoredTable(spark, f"{tmp_path}/t", "part", "k").read()) == [
        (1,)
    ]


def test_upsert_rewrites_only_affected_partitions(spark, frame, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t", "part", "k")
    schema = "k string, n int, v int"
    table.upsert(
        frame(schema, [("a", 1, 1), ("b/é %", 1, 1), (None, 1, 1)]), ["k", "n"]
    )
    folders_before = table.version.folders
    table.upsert(frame(schema, [("b/é %", 2, 2), (None, 1, 2)]), ["k", "n"])
    assert collect_rows(table.read()) == [
        ("a", 1, 1),
        ("b/é %", 1, 1),
        ("b/é %", 2, 2),
        (None, 1, 2),
    ]
    assert [
        name
        for name in folders_before
        if table.version.folders[name] == folders_before[name]
    ] == ["a"]


def test_rows_that_fail_verification_are_not_committed(spark, frame, tmp_path):
    def fail_verification(written_df):
        raise ValueError(f"{written_df.count()} bad rows")

    table = StoredTable(spark, f"{tmp_path}/t", "part", "k")
    table.replace(frame("k int", [(1,)]))
    with pytest.raises(ValueError, match="2 bad rows"):
        table.replace_partitions(frame("k int", [(1,), (1,)]), verify=fail_verification)
    assert collect_rows(StoredTable(spark, f"{tmp_path}/t", "part", "k").read()) == [
        (1,)
    ]
    assert len(table.versions.unused_folders()) == 1


def test_unused_folders_exclude_retained_versions(spark, frame, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t", "part", "k")
    written_dirs = []
    for _ in range(3):
        partition_dir = table.replace(frame("k int", [(1,)])).folders["1"]
        written_dirs.append(table.versions.path(partition_dir).rpartition("/")[0])
    assert table.versions.unused_folders(keep=2) == written_dirs[:1]
    assert table.versions.unused_folders(keep=1) == sorted(written_dirs[:2])


def test_run_log_reads_appended_entries_as_dataframe(spark, tmp_path):
    log = RunLog(spark, f"{tmp_path}/log", "day date, note string")
    assert log.read().isEmpty()
    log.append([{"day": TODAY, "note": "two\nlines"}])
    log.append([{"day": None, "note": None}])
    entries_df = log.read().where("logged_at IS NOT NULL")
    assert collect_rows(entries_df, "day note") == [(TODAY, "two\nlines"), (None, None)]

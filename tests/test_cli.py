"""Test the CLI in-process using the shared test Spark session."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from marketlens.catalog import QUERIES
from marketlens.cli import main
from marketlens.jobs.refresh import refresh_reports
from marketlens.plans.returns.reports import ALL_REPORTS, AMAZON_REASONS, MAIN_REPORTS
from marketlens.sources.report_store import ReportStore
from marketlens.sources.tables import Tables
from tests.helpers import make_records, collect_rows, write_table


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(QUERIES)


def test_query_accepts_typed_parameters_and_saves_results(spark, data, tmp_path):
    returns = make_records(
        "request_date currency refunded_amount",
        (date(2026, 1, 1), "123", 9.0),
        (date(2026, 1, 1), "GBP", 9.0),
        sku="A",
    )
    command = [
        "query",
        "filtered_report_export",
        "--input",
        data(amazon_returns=returns),
    ]
    options = ["--run-date", "2026-01-02", "--save", f"{tmp_path}/out"]
    settings = ["--set", "ccy=123", "--set", "min_refund=8.50", "--set", "page_size=1"]
    assert main([*command, *options, *settings]) == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "sku page") == [("A", 1)]
    assert main([*command, "--set", "colour=red"]) == 1


def test_query_accepts_nested_settings_as_json(spark, data, tmp_path):
    # The email addresses are synthetic.
    senders = [("ann@mail.example",), ("robot@mail.example",), ("robot@mail.example",)]
    input_dir = data(
        support_messages=make_records("from_msg", *senders, source=1, date=datetime.max)
    )
    exclusions = 'exclusions={"addresses": ["robot@mail.example"]}'
    command = [
        "query",
        "customer_message_volume",
        "--input",
        input_dir,
        "--set",
        exclusions,
    ]
    assert main([*command, "--save", f"{tmp_path}/out"]) == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "message_count") == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("load-tables --input {tables}", "amazon_returns"),
        ("sync-ads --input {tables} --run-date 2026-07-14", "."),
        ("load-csv {inbox}/returns.csv", "returns"),
        ("stream ad-spend --inbox {inbox}", "totals"),
        ("stream-reports --input {tables} --inbox {inbox}", "reports"),
    ],
)
def test_each_job_commits_its_output(data, tmp_path, command, output):
    input_dir = data(ppc=[{"snapshot_date": date(2026, 7, 1)}])
    inbox_dir = tmp_path / "inbox"
    for table_name in ("amazon_returns", "ebay_returns", "ppc_performance"):
        write_table(inbox_dir / table_name / "first.parquet", table_name, [{}])
    header = "id,order_id,request_date,currency,qty,refunded_amount,comments"
    (inbox_dir / "returns.csv").write_text(f"{header}\n1,O1,2026-07-01,,,,\n")

    args = command.format(tables=input_dir, inbox=inbox_dir).split()
    assert main([*args, "--output", f"{tmp_path}/out"]) == 0
    assert (tmp_path / "out" / output / "versions" / "0000000001.json").exists()
    assert main(["unused-folders", "--output", f"{tmp_path}/out/{output}"]) == 0


def test_sql_command_can_query_source_tables(spark, data, capsys):
    input_dir = data(inv_final_stock=make_records("stock", (1200,), (34,)))
    assert (
        main(["sql", "SELECT sum(stock) FROM inv_final_stock", "--input", input_dir])
        == 0
    )
    assert "1234" in capsys.readouterr().out


def test_refresh_exits_with_1_unless_reports_are_published(
    spark, sample_dir, tmp_path, caplog
):
    output_args = ["--output", str(tmp_path)]
    refresh_command = [
        "refresh",
        "--input",
        sample_dir,
        "--run-date",
        "2026-07-14",
        *output_args,
    ]
    assert main(refresh_command) == 1
    assert "under its floor of 900" in caplog.text
    assert (
        main([*refresh_command, *[f"--floor={name}=1" for name in MAIN_REPORTS]]) == 0
    )
    assert all(name in ReportStore(spark, str(tmp_path)) for name in ALL_REPORTS)
    assert main(["share", "--shared", f"{tmp_path}/shared", *output_args]) == 0
    assert main(["rollback", *output_args]) == 1


def test_published_reports_can_be_browsed_and_compared(spark, data, tmp_path, capsys):
    run_date = date(2026, 7, 14)
    output_args = ["--output", f"{tmp_path}/reports"]
    returns = [("CHEAP", 1.0), ("CHEAP", 1.0), ("COSTLY", 9.0), ("ADDED", 0.5)]
    for snapshot in (returns[:3], returns):
        amazon_returns = make_records(
            "reason refunded_amount", *snapshot, request_date=run_date, currency="GBP"
        )
        tables = Tables(spark, data(amazon_returns=amazon_returns))
        refresh_reports(
            tables, ReportStore(spark, output_args[1]), run_date, {}, [AMAZON_REASONS]
        )

    show_command = ["show", AMAZON_REASONS, *output_args, "--ccy", "GBP"]
    assert main([*show_command, "--min-refund", "1", "--sort", "return_count"]) == 0
    assert re.findall("CHEAP|COSTLY|ADDED", capsys.readouterr().out) == [
        "CHEAP",
        "COSTLY",
    ]
    assert (
        main(
            [
                *show_command,
                "--reason",
                "ADDED",
                "--save",
                f"{tmp_path}/csv",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.csv(f"{tmp_path}/csv", header=True), "reason rank"
    ) == [("ADDED", "3")]
    assert (
        main(["changes", AMAZON_REASONS, *output_args, "--save", f"{tmp_path}/changes"])
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/changes").drop("ccy")) == [
        ("ADDED", "added", None, None, None),
        ("CHEAP", "changed", "pct_of_count", "66.7", "50.0"),
        ("COSTLY", "changed", "pct_of_count", "33.3", "25.0"),
    ]


def test_floor_option_rejects_unknown_report_name():
    with pytest.raises(SystemExit):
        main(["refresh", "--input", "in", "--output", "out", "--floor", "amazon=1"])


def test_extract_fails_fast_without_database_url(monkeypatch, caplog):
    monkeypatch.delenv("MARKETLENS_DB_URL", raising=False)
    assert main(["extract", "--output", "out"]) == 1
    assert "MARKETLENS_DB_URL" in caplog.text

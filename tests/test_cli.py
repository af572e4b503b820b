"""End-to-end tests for CLI commands, covering arguments, printed output and stored data."""

import json
from pathlib import Path

import pytest

from tests.support.builders import HEADER, event, make_sale, write_csv, write_lines
from tillworks.catalogue import discover_queries
from tillworks.cli.main import COMMANDS, main
from tillworks.warehouse.model import FACT_TABLE
from tillworks.warehouse.store import Warehouse


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command, assert its exit status, and return stdout with spaces removed."""

    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_batch_job_accepts_managed_service_arguments(run, shop_csv, tmp_path):
    path_args = ("--SOURCE_PATH", shop_csv, "--OUTPUT_PATH", tmp_path / "out")
    stdout = run("daily-sales", *path_args, "--JOB_NAME", "nightly")
    assert "|R0|2026-09-01|2026|9|1|1|1|100.25|" in stdout
    assert "|42|6|11|31|1|30|30|" in stdout


def test_rejects_misspelled_option(run, tmp_path):
    with pytest.raises(SystemExit):
        run("warehouse-report", "--warehouse", tmp_path, "--asof", "2026-10-03")


def test_command_fails_on_invalid_header(run, shop_csv, tmp_path, caplog):
    run("check-headers", "--source", shop_csv)
    source = write_csv(
        tmp_path / "bad.csv", [make_sale("T1")], header=HEADER.replace(",quantity", "")
    )
    run(
        "warehouse-load",
        "--source",
        source,
        "--warehouse",
        tmp_path / "warehouse",
        status=1,
    )
    assert "'missing_columns': 'quantity'" in caplog.text


def test_warehouse_check_trace_merge_insert_and_report(spark, run, shop_csv, tmp_path):
    root = tmp_path / "warehouse"
    warehouse_args = ("--warehouse", root)
    check_args = (
        "--as-of",
        "2026-10-03",
        "--expect",
        "fact_rows=31",
        "month_sales=3442.50",
    )
    stdout = run(
        "warehouse-check", "--source", shop_csv, *warehouse_args, *check_args, status=1
    )
    assert "8checkspassed,1failed" in stdout

    trace_args = (
        "warehouse-trace",
        *warehouse_args,
        "--transaction-id",
        "T04",
        "--times",
    )
    assert "T04isstaged2times" in run(*trace_args, 2) == run(*trace_args, 1, status=1)

    updates_csv = write_csv(
        tmp_path / "more.csv",
        [make_sale("T00"), make_sale("T99", transaction_amount="500")],
    )
    stdout = run("warehouse-merge", "--source", updates_csv, *warehouse_args)
    assert "|inserted|1|" in stdout
    assert "|updated|1|" in stdout

    fact_path = Warehouse(spark, str(root)).table(FACT_TABLE).path
    assert "|unique|31|" in run(
        "warehouse-insert", "--pending", fact_path, *warehouse_args
    )
    assert "|C1|510.00|\n|C29|129.25|" in run(
        "warehouse-report", *warehouse_args, "--as-of", "2026-10-03"
    )


def test_sql_check_runs_all_custom_checks_and_sets_exit_status(spark, run, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "data/numbers.parquet"))
    checks = [
        {"name": "mean", "sql": "SELECT avg(id) FROM numbers;", "expected": 1.5},
        {
            "name": "none",
            "sql": "SELECT id FROM numbers WHERE id > 9",
            "expected": None,
        },
        {"name": "differs", "sql": "SELECT count(*) FROM numbers", "expected": 5},
        {"name": "broken", "sql": "SELECT max(id) FROM nowhere", "expected": None},
    ]
    for count, status in ((2, 0), (4, 1)):
        checks_path = write_lines(
            tmp_path / "checks.json", [json.dumps(checks[:count])]
        )
        stdout = run(
            "sql-check",
            "--checks",
            checks_path,
            "--data",
            tmp_path / "data",
            status=status,
        )
        assert f"2checkspassed,{count - 2}failed" in stdout
    assert "|differs|4.00|5.00|false|" in stdout


def test_lake_extract_rebuild_ingest_replay_and_compact(run, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    records = [make_sale("T1"), make_sale("T2", payment_method="cash")]
    export_path = write_lines(tmp_path / "export.json", map(json.dumps, records))
    source_args = (
        "--system",
        "shop",
        "--cursor",
        "transaction_id",
        "--connector",
        "json",
    )
    assert "transaction_id=T2" in run(
        "lake-extract", *lake_args, *source_args, "--settings", f"path={export_path}"
    )
    assert "|true|2|1|0|1|" in run("lake-rebuild", *lake_args)

    feed_path = write_lines(
        tmp_path / "feed.jsonl", map(json.dumps, [make_sale("T1"), make_sale("T3")])
    )
    run("lake-ingest", *lake_args, "--feed", feed_path)
    assert "Recovered1" in run("lake-replay", *lake_args)
    assert "Compacted1" in run("lake-compact", *lake_args)
    assert "|30.0|" in run(
        "sql", *lake_args, "--statement", "SELECT total_sales FROM region_daily_sales"
    )


def test_api_extracts_are_ingested_one_file_per_batch(run, tmp_path):
    lake_args = ("--lake", tmp_path / "lake")
    source_args = ("--system", "web", "--cursor", "row_id", "--connector", "api")
    for row_id in (1, 2):
        records = [
            make_sale(f"T{row_id}", row_id=row_id),
            make_sale(None, row_id=row_id),
        ]
        (tmp_path / "page-1").write_text(json.dumps({"pages": 1, "records": records}))
        run(
            "lake-extract",
            *lake_args,
            *source_args,
            "--settings",
            f"url={tmp_path.as_uri()}/page-{{page}}",
        )
    run("lake-ingest", *lake_args, "--batch-files", 1)
    batch_ids_sql = (
        "SELECT sort_array(collect_list(batch_id)) FROM quarantined_transactions"
    )
    assert "|[0,1]|" in run("sql", *lake_args, "--statement", batch_ids_sql)
    assert "|20.0|" in run(
        "sql", *lake_args, "--statement", "SELECT total_sales FROM region_daily_sales"
    )


def test_warehouse_load_reads_multiline_fields_when_enabled(run, tmp_path):
    source = write_csv(
        tmp_path / "notes.csv", [make_sale("T1", customer_id="two\nlines")]
    )
    path_args = ("--source", source, "--warehouse", tmp_path / "warehouse")
    assert "|FACT_ROWS|1|" in run("warehouse-load", *path_args, "--multi-line")


def test_lake_stream_populates_lake_from_feed_only(run, inbox, tmp_path):
    inbox.deliver(json.dumps(make_sale("T1")))
    run(
        "lake-stream",
        "--lake",
        tmp_path,
        "--feed",
        inbox.path,
        "--feed-format",
        "parquet",
    )
    assert Path(tmp_path, "curated/region_daily_sales/year=2026/month=9/day=1").is_dir()


def test_stamp_process_and_redrive_events(run, tmp_path):
    lines = [
        event("T1"),
        event("T2", amount=5),
        event("T2"),
        "",
        event("T3", customer_id=None),
    ]
    source = write_lines(tmp_path / "events.jsonl", lines)
    producer_dir = tmp_path / "producer"
    assert "|4|3|1|" in run("stamp-events", "--feed", source, "--output", producer_dir)

    path_args = ("--feed", producer_dir / "stamped", "--output", tmp_path / "out")
    stdout = run("process-events", *path_args, "--also", "top-customers")
    assert "|4|2|2|1|" in stdout
    assert "|NORTH|2|2|15.0|" in stdout
    progress = json.loads(Path(tmp_path, "out/progress.json").read_text())
    assert progress["last_processed_transaction_id"] == "T2"
    top_customers = json.loads(Path(tmp_path, "out/top_customers.json").read_text())
    assert top_customers == {"leaders": [{"customer_id": "C1", "total_sales": 15.0}]}

    run(
        "process-events",
        *path_args,
        "--also",
        "top-customers",
        "hourly-sales",
        status=1,
    )
    assert "Recovered1" in run(
        "redrive-events", *path_args[2:], "--also", "top-customers"
    )


def test_process_events_fails_on_missing_feed(run, tmp_path):
    run(
        "process-events",
        "--feed",
        tmp_path / "nothing",
        "--output",
        tmp_path / "out",
        status=1,
    )


def test_sql_script_runs_statements_in_order(run, tmp_path):
    lines = [
        "\ufeff-- first;",
        "SELECT 'a;b' AS text;",
        "",
        "SELECT",
        "  1 + 1 AS two; ",
        "-- end",
    ]
    stdout = run("sql-script", "--script", write_lines(tmp_path / "reports.sql", lines))
    assert stdout.count("Statement") == 2
    assert stdout.index("|a;b|") < stdout.index("|2|")


def test_runs_catalogue_query_by_name(spark, run, sample_dir, tmp_path):
    run(
        "query",
        "--name",
        "top_customers",
        "--data",
        sample_dir,
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_every_command_and_query_is_documented():
    root = Path(__file__).parent.parent
    docs = (root / "README.md").read_text() + (root / "docs/queries.md").read_text()
    names = [
        *(command.__name__.replace("_", "-") for command in COMMANDS),
        *discover_queries(),
    ]
    assert [name for name in names if f"| `{name}` |" not in docs] == []

import pytest

from shopwarden.cli import main
from shopwarden.sources.warehouse import Warehouse
from tests.support import sample_dir

# Maps each command to a table it populates. Ordered so that every command has input to process.
COMMANDS = {
    "adopt-history": "users",
    "load-terms": "terms",
    "load-orders": "orders",
    "publish-logs": "logs",
    "enrich": "enriched_orders",
    "enrich-graded": "graded_orders",
    "handle-violations": "violations",
    "rescan --stored-terms": "enriched_orders",
    "compact --table violations": "violations",
    "merge-contacts": "users",
    "daily-metrics": "daily_regions",
    "watch-comments": "comment_windows",
    "relay --topics logs,warnings=old_warnings --since 2024-03-01": "relay_counts",
    "clean-logs": "page_events",
    "count-logs": "search_counts",
    "sessions": "sessions",
    "match-payments": "order_payments",
    "upsert-cells": "user_cells",
    "compact --table user_cells": "user_cells",
    "widen-orders": "widened_orders",
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))

    def run_command(command: str) -> Warehouse:
        main(
            [
                *command.split(),
                "--data",
                sample_dir("sf0.001"),
                "--warehouse",
                warehouse_dir,
            ]
        )
        return Warehouse(spark, warehouse_dir)

    return run_command


def test_jobs_populate_output_tables(run):
    for command, table in COMMANDS.items():
        assert not run(command).stored(table).is_blank(), command
    warehouse = run("sync --polls 1")
    stored_count = warehouse.stored("enriched_orders").read().count()
    assert warehouse.broker.read("enriched_orders").count() == stored_count
    replica = run("replicate --topic enriched_orders").stored("enriched_orders_replica")
    assert replica.read().count() == stored_count
    assert not run("publish-reviews --topic reviews").broker.read("reviews").isEmpty()


def test_numbered_runs_are_idempotent_in_any_order(run):
    counts = [
        run(f"load-orders --run {n}").stored("orders").read().count()
        for n in (8, 8, 7, 8)
    ]
    assert counts[0] == counts[1] < counts[2] == counts[3]


def test_moderate_show_prints_records(run, capsys):
    run("moderate --show")
    assert '"action_taken":"blocked"' in capsys.readouterr().out


def test_archive_compact_and_ingest_round_trip(run, tmp_path):
    archive = run("archive --topic logs --time-field ts --once").archive("logs")
    run(f"compact-archive --topic logs --target {tmp_path} --max-file-bytes 5000")
    warehouse = run(f"ingest-devices --folder {tmp_path}/day=error_bucket")
    malformed_df = archive.read().filter("day = 'error_bucket'")
    assert warehouse.rejects("devices").count() == malformed_df.count() > 0


def test_report_prints_to_stdout_or_writes_parquet(spark, tmp_path, capsys):
    report_args = ["report", "top_ds_counts", "--data", sample_dir("sf0.001")]
    main(report_args)
    assert "order_rows" in capsys.readouterr().out
    main([*report_args, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5

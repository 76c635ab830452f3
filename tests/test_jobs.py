"""Command-line entry points: argument parsing and runs against small tables."""

from __future__ import annotations

import os

from conftest import data_dir

from eventlake import jobs
from eventlake.operators.catalog import create_event_table
from eventlake.runtime import read_table
from eventlake.schema import RAW_COLUMNS


def test_stage_defaults_to_yesterday():
    args = jobs.parser().parse_args(["stage", "--silver-location", "s", "--quarantine-location", "q"])
    assert args.lookback_days == 1 and args.raw_table == "raw.events"


def test_report_and_stage_commands(spark, tmp_path):
    out = tmp_path / "report"
    jobs.run(jobs.parser().parse_args(["report", "daily_event_counts", "--tables", data_dir("sf0.001"), "--out", str(out)]), spark)
    assert spark.read.parquet(str(out)).count() > 0

    tag = f"{os.getpid()}_{abs(hash(str(tmp_path))) % 10**8}"
    raw = f"raw.cli_{tag}"
    create_event_table(spark, raw, str(tmp_path / "raw"))
    read_table(spark, data_dir("sf0.001"), "raw_events").select(*RAW_COLUMNS).write.insertInto(raw)
    argv = [
        "stage", "--raw-table", raw, "--silver-table", f"silver.cli_{tag}", "--silver-location", str(tmp_path / "silver"),
        "--quarantine-table", f"silver.cliq_{tag}", "--quarantine-location", str(tmp_path / "q"),
        "--run-date", "2025-03-10", "--lookback-days", "3",
    ]
    jobs.run(jobs.parser().parse_args(argv), spark)
    dates = {str(r[0]) for r in spark.table(f"silver.cli_{tag}").select("date").distinct().collect()}
    assert dates and dates <= {"2025-03-07", "2025-03-08", "2025-03-09"}


def test_ingest_command_drains_a_folder(spark, tmp_path):
    store = tmp_path / "store"
    read_table(spark, data_dir("sf0.001"), "topic_records").write.parquet(str(store))
    tag = f"{os.getpid()}_{abs(hash(str(tmp_path))) % 10**8}"
    argv = ["ingest", "--source", str(store), "--table", f"raw.cli_in_{tag}", "--location", str(tmp_path / "raw"),
            "--checkpoint", str(tmp_path / "cp"), "--drain"]
    jobs.run(jobs.parser().parse_args(argv), spark)
    assert spark.table(f"raw.cli_in_{tag}").count() > 0

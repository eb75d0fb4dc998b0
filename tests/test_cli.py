"""The command line runs the pipeline and single reports."""

import os

from basketflow.__main__ import main


def test_reports_command(spark, sf0001, tmp_path):
    summary = main(["reports", "--tables", sf0001, "--as-of", "2024-03-10", "--work", str(tmp_path / "run")])
    assert set(summary["reports"]) == {"conversion_stats", "product_stats", "view_stats"}


def test_single_report_command(spark, sf0001, tmp_path):
    out = str(tmp_path / "views")
    main(["report", "view_stats", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_backfill_command(spark, sf0001, tmp_path):
    summary = main(["backfill", "--tables", sf0001, "--first", "2024-03-01", "--last", "2024-03-03",
                    "--work", str(tmp_path / "fill")])
    assert summary["accepted"] > 0 and os.path.isdir(tmp_path / "fill" / "warehouse")

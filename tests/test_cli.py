"""End-to-end tests of typical CLI workflows against a single lake."""

from __future__ import annotations

import pandas as pd
import pytest

from holdfast.cli import main
from holdfast.queries.zones import kpi_by_contract
from holdfast.session import default_options
from holdfast.sources.zones import DATABASE_OPTION, Lake
from tests.comparing import assert_same_rows, sorted_rows


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    """Return a function that runs a CLI command against the lake, asserts success and returns its stdout."""
    monkeypatch.setenv("HOLDFAST_ROOT", lake.root)
    monkeypatch.setenv("HOLDFAST_DATABASE", "command_line")

    def run_command(*args) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def export(small_tables, tmp_path):
    """Write the source data as a billing system export: one CSV file with a camel-case header."""
    source_pdf = pd.read_parquet(small_tables / "source_subscribers.parquet")
    path = tmp_path / "export.csv"
    source_pdf.rename(columns=lambda name: name.title().replace("_", "")).to_csv(
        path, index=False
    )
    return path


def test_running_stages_individually_matches_rebuild(spark, lake: Lake, run, export):
    assert "churn_raw (empty)" in run("init")
    assert "Month-to-month" in run("rebuild", export, "--factor", 3)
    kpis = sorted_rows(spark.table("command_line.gold_churn_kpis"))
    assert sum(row[1] for row in kpis) == 3 * len(pd.read_csv(export))

    for command in (
        ("ingest", export, "--factor", 3),
        ("silver", "--all-columns"),
        ("gold",),
    ):
        run(*command)
    assert_same_rows(lake["kpis"].read(), kpis)
    assert len(run("superseded").splitlines()) == 4
    assert "MonthlyCharges" in run("inspect", "bronze")


def test_pipeline_from_ingestion_to_scoring(lake: Lake, run, export, small_tables):
    run("exports", export)
    run("silver", "--accepted", "exports")
    assert lake["silver"].read().count() == len(pd.read_csv(export))

    run(
        "rebuild",
        small_tables / "bronze_subscribers.parquet",
        "--format",
        "parquet",
        "--factor",
        1,
    )
    assert "failed_columns" in run("validate", small_tables / "allowed_values.parquet")
    run("silver", "--accepted", "validated")
    assert lake["silver"].read().select("contract").distinct().count() == 3

    assert "inserted" in run("merge", small_tables / "subscriber_updates.parquet")
    run("gold")
    assert "n_shared_subscribers" in run("split")
    assert "monthly_contract" in run("odds")
    assert "tenure_bucket" in run("experiment", "importance")
    assert "auc_roc" in run("train")
    assert "churn_proba" in run("score", small_tables / "current_subscribers.parquet")
    run("stream", "model_monitor", small_tables / "holdout_scores.parquet")
    assert "recall_pos" in run("inspect", "model_monitor")


def test_query_result_is_saved_as_report(lake: Lake, run, small_tables):
    run("query", "label_distribution", small_tables)
    assert lake.report("label_distribution").read().columns == [
        "churn",
        "n_rows",
        "pct",
    ]


def test_queries_publish_to_configured_lake_and_scratch_runs_do_not_overwrite(
    spark, lake, run, database, configure, small_tables
):
    with default_options(spark, {DATABASE_OPTION: database}):
        for _ in range(2):
            scratch_df = kpi_by_contract(spark, str(small_tables))
    assert (
        spark.table(f"{database}.gold_churn_kpis").inputFiles()
        == scratch_df.inputFiles()
    )

    run("--database", database, "query", "kpi_by_contract", small_tables)
    run("--database", database, "query", "prediction_table", small_tables)
    configure(DATABASE_OPTION, database)
    assert_same_rows(kpi_by_contract(spark, str(small_tables)), lake["kpis"].read())
    assert_same_rows(
        spark.table(f"{database}_scratch.gold_churn_kpis"), lake["kpis"].read()
    )
    for zone in ("kpis", "predictions"):
        assert set(spark.table(f"{database}.gold_churn_{zone}").inputFiles()) == set(
            lake[zone].read().inputFiles()
        )


def test_stage_reports_missing_input(lake: Lake, capsys):
    assert main(["--root", lake.root, "gold"]) == 1
    assert "nothing has been published" in capsys.readouterr().err

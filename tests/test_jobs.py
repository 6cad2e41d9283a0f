"""Tests for the batch jobs: published outputs, reported metrics, idempotency and failure recovery."""

from __future__ import annotations

import csv
import gzip
import io
import math
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pytest
from pyspark import TaskContext

from holdfast import schemas
from holdfast.operators.exports import parse_export_lines, parse_exports
from holdfast.plans import intake, medallion, reports
from holdfast.queries import evaluation, zones
from holdfast.sources.csv import read_export_lines
from holdfast.sources.tables import read_table, read_tables, table_path
from holdfast.sources.zones import Lake, Zone
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows
from tests.rows import (
    collect_column,
    collect_by_key,
    make_synthetic_subscribers,
    raw_row,
    silver_row,
    table,
    update_row,
)

NOISY_COLUMNS = ("senior_citizen", "tenure", "monthly_charges")


@pytest.fixture
def source(spark, small_tables):
    return read_table(spark, str(small_tables), "source_subscribers")


def _inject_publish_failure(monkeypatch, zone: Zone) -> None:
    def fail_publish(*_):
        raise InterruptedError

    monkeypatch.setattr(zone, "publish", fail_publish)


def _read_zone_files(zone: Zone) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(zone.path.removeprefix("file:")).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_bronze_contains_100_noisy_replicas_per_source_row(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    bronze = collect_by_key(zones.ingest_to_bronze(spark, data_dir), "customer_id")
    originals = read_table(spark, data_dir, "source_subscribers").collect()
    string_cols = [
        name for name in schemas.SUBSCRIBER_COLUMNS[1:] if name not in NOISY_COLUMNS
    ]
    assert len(bronze) == 100 * len(originals)
    for original in originals:
        expected = [
            original[name] and pytest.approx(original[name], rel=0.02, nan_ok=True)
            for name in NOISY_COLUMNS
        ]
        for replica in (
            bronze[f"{original.customer_id}-r{index}"] for index in range(100)
        ):
            assert [replica[name] for name in string_cols] == [
                original[name] or None for name in string_cols
            ]
            assert [replica[name] for name in NOISY_COLUMNS] == expected


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_rebuilt_kpis_match_source_aggregates(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    rows_by_contract = defaultdict(list)
    for row in read_table(spark, data_dir, "source_subscribers").collect():
        rows_by_contract[row.contract or None].append(row)
    kpis = collect_by_key(zones.medallion_rebuild(spark, data_dir), "contract")
    assert set(kpis) == set(rows_by_contract)
    for contract, rows in rows_by_contract.items():
        charges = [
            row.monthly_charges for row in rows if row.monthly_charges is not None
        ]
        charges = list(filter(math.isfinite, charges))
        revenue = (
            pytest.approx(fmean(charges), abs=0.02 * fmean(map(abs, charges)) + 0.005)
            if charges
            else None
        )
        churn_pct = pytest.approx(
            100 * fmean((row.churn or "").lower() == "yes" for row in rows), abs=0.00501
        )
        assert kpis[contract][1:] == (100 * len(rows), churn_pct, revenue)
    assert_same_rows(spark.table("churn_db.gold_churn_kpis"), kpis.values())
    for name in ("silver_churn_clean", "gold_churn_features"):
        assert spark.table(f"churn_db.{name}").count() == sum(
            row.nb_clients for row in kpis.values()
        )


def test_bronze_files_are_gzipped_csv_with_header(spark, lake):
    medallion.ingest(
        lake, table(spark, make_synthetic_subscribers(120), schemas.SILVER)
    )
    gzipped = [
        content
        for path, content in _read_zone_files(lake["bronze"]).items()
        if path.name.startswith("part-")
    ]
    csv_texts = [gzip.decompress(content).decode() for content in gzipped]
    parsed_files = [list(csv.reader(io.StringIO(text))) for text in csv_texts]
    assert {tuple(records[0]) for records in parsed_files} == {
        schemas.SUBSCRIBER_COLUMNS
    }
    assert sum(len(records) - 1 for records in parsed_files) == 12_000
    assert sum(map(len, gzipped)) < sum(map(len, csv_texts)) / 3
    assert spark.read.csv(lake["bronze"].path, header=True).count() == 12_000


def test_every_stage_reports_rows_read_and_written(spark, lake):
    raw = table(
        spark,
        [
            raw_row(),
            raw_row(),
            raw_row(contract="Two year"),
            raw_row(gender="Male"),
            {},
        ],
        schemas.RAW,
    )
    assert list(map(str, medallion.rebuild(lake, raw, factor=1))) == [
        "bronze: read 5 rows, wrote 5 rows of 21 columns",
        "silver: read 5 rows, wrote 3 rows of 21 columns",
        "gold_features: read 3 rows, wrote 3 rows of 17 columns",
        "gold_kpis: read 3 rows, wrote 2 rows of 4 columns",
    ]


def test_stage_with_empty_output_still_reports_rows_read(spark, lake):
    medallion.ingest(lake, table(spark, [{}, {}], schemas.RAW), factor=1)
    assert (
        str(medallion.build_silver(lake))
        == "silver: read 2 rows, wrote 0 rows of 21 columns"
    )
    unlabelled = table(spark, [silver_row()], schemas.UNLABELLED)
    assert (
        str(medallion.build_kpis(lake, unlabelled))
        == "gold_kpis: read 1 rows, wrote 0 rows of 4 columns"
    )


def test_ingest_row_counts_reflect_dropped_rows(lake, source, monkeypatch):
    monkeypatch.setattr(medallion, "amplify", lambda df, *_, **__: df.limit(6))
    result = medallion.ingest(lake, source, factor=3)
    assert (result.rows_read, result.rows_written) == (source.count(), 6)


def test_kpis_are_empty_without_label_and_grouping_columns(spark, lake):
    kpis = medallion.build_kpis(lake, table(spark, [("A",)], "customer_id string")).rows
    assert (kpis.columns, kpis.count()) == (
        ["contract", "nb_clients", "taux_churn_pct"],
        0,
    )


def test_external_bronze_csv_is_read_in_multiple_partitions(lake, configure):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    lake.create_zones()
    Path(lake["bronze"].path.removeprefix("file:"), "raw.csv").write_text(
        "customerID,tenure\n" + "A,1\n" * 20_000
    )
    bronze = medallion.read_bronze(lake)
    assert bronze.rdd.getNumPartitions() > 5 and bronze.count() == 20_000


def test_failed_rebuild_skips_downstream_stages_and_rerun_matches_clean_run(
    spark, tmp_path, monkeypatch, source
):
    clean_lake, failed_lake = (
        Lake(spark, str(tmp_path / name), database=None)
        for name in ("clean", "stopped")
    )
    medallion.rebuild(clean_lake, source, factor=3)
    _inject_publish_failure(monkeypatch, failed_lake["silver"])
    with pytest.raises(InterruptedError):
        medallion.rebuild(failed_lake, source, factor=3)
    assert [name for name, zone in failed_lake.zones.items() if zone.exists()] == [
        "bronze"
    ]

    rerun_lake = Lake(spark, failed_lake.root, database=None)
    medallion.rebuild(rerun_lake, source, factor=3)
    assert_same_rows(
        medallion.read_bronze(rerun_lake), medallion.read_bronze(clean_lake)
    )
    for name in ("silver", "features", "kpis"):
        assert_same_rows(rerun_lake[name].read(), clean_lake[name].read())


@pytest.mark.parametrize("factor", [1, 3])
def test_task_retries_do_not_duplicate_rows(spark, lake, configure, source, factor):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this task's executor is lost")

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    retried = medallion.ingest(
        lake, source.mapInArrow(fail_on_first_attempt, source.schema), factor
    )
    assert retried.rows_written == factor * source.count()
    assert_same_rows(retried.rows, medallion.ingest(lake, source, factor).rows)


def test_build_silver_preserves_bronze_and_rejects_missing_required_columns(
    spark, lake, source
):
    medallion.ingest(
        lake,
        source.drop("gender").withColumnRenamed("customer_id", "customerID"),
        factor=2,
    )
    bronze_files = _read_zone_files(lake["bronze"])
    with pytest.raises(schemas.SchemaError, match="gender"):
        medallion.build_silver(lake, require_all_columns=True)
    assert not lake["silver"].exists()
    assert all(
        key[-3:] in ("-r0", "-r1")
        for key in collect_column(medallion.build_silver(lake).rows, "customer_id")
    )
    assert _read_zone_files(lake["bronze"]) == bronze_files

    medallion.ingest(lake, source.drop("customer_id"), factor=1)
    with pytest.raises(schemas.SchemaError, match="customer_id"):
        medallion.build_silver(lake)


def test_every_raw_row_is_accepted_or_quarantined_unchanged(spark, lake, odd_tables):
    raw, allowed_values = read_tables(
        spark, str(odd_tables), "bronze_subscribers", "allowed_values"
    ).values()
    result = intake.validate_and_quarantine(lake, raw, allowed_values)
    assert_same_rows(result.accepted.union(result.quarantined.select(raw.columns)), raw)
    output_dir = lake["validated"].current()
    assert (
        0
        < spark.read.parquet(f"{output_dir}/verdict=accepted").count()
        == result.accepted.count()
    )


def test_exports_are_parsed_with_per_file_headers(spark, lake):
    # The second file's lines are corrupted on purpose.
    files = [
        ("a", 'Churn,customerID,note\r\nNo," A,1",x\r\n'),
        ("b", 'CUSTOMER ID,tenure\nB,\nC\nD,"1"2\n'),
    ]
    result = intake.load_exports(lake, table(spark, files, schemas.EXPORT_FILES))
    accepted = result.accepted.select("file_name", "customer_id", "tenure", "churn")
    assert_same_rows(accepted, [("a", " A,1", None, "No"), ("b", "B", None, None)])
    assert_same_rows(result.quarantined, [("b", "C"), ("b", 'D,"1"2')])


def test_partitioned_line_parsing_matches_whole_file_parsing(
    spark, tmp_path, configure
):
    # Some lines are corrupted on purpose, and one repeats its header.
    large_csv = (
        "\r\n\nChurn,customerID\r\n" + 'No,"A\r1"\r\n\nx\n' * 3_000 + "Churn,customerID"
    )
    files = {"a": large_csv, "b": 'x"\n1\n', "c": ""}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", 5_000)
    lines_df = read_export_lines(spark, str(tmp_path))
    files_df = table(
        spark,
        [(f"file:{tmp_path}/{name}", text) for name, text in files.items()],
        schemas.EXPORT_FILES,
    )
    assert lines_df.rdd.getNumPartitions() > 5
    assert_same_rows(parse_export_lines(lines_df), parse_exports(files_df))


@pytest.fixture
def changes(spark):
    updates = [
        update_row(1, day=5, customer_id="A", tenure=1.0),
        update_row(2, day=5, customer_id="A", tenure=None),
        update_row(3, day=4, customer_id="A", tenure=3.0),
        update_row(4, day=None, customer_id="A", tenure=4.0),
        update_row(5, day=None, customer_id="new", tenure=5.0),
        update_row(6, customer_id=None, tenure=6.0),
    ]
    return table(spark, updates * 2, schemas.UPDATES)


def test_merge_applies_latest_update_and_is_idempotent(spark, lake, changes):
    rows = [
        silver_row(customer_id=key, tenure=float(n))
        for n, key in enumerate(["A", "A", "A-r0", None], start=10)
    ]
    lake["silver"].replace(table(spark, rows, schemas.SILVER))
    merged = intake.merge_into_silver(lake, changes)
    expected = [
        ("A", None, 2, "updated"),
        ("new", 5.0, 5, "inserted"),
        ("A-r0", 12.0, None, "kept"),
    ]
    actual = merged.select("customer_id", "tenure", "update_id", "merge_action")
    assert_same_rows(actual, [*expected, (None, 13.0, None, "kept")])
    remerged = intake.merge_into_silver(lake, changes)
    assert_same_rows(
        remerged.select(schemas.SILVER.names), merged.select(schemas.SILVER.names)
    )
    assert medallion.build_gold(lake)[0].rows_written == 4


def test_failed_merge_leaves_previous_version_readable(
    spark, lake, monkeypatch, changes
):
    previous_rows = sorted_rows(
        lake["silver"].replace(
            table(spark, make_synthetic_subscribers(5), schemas.SILVER)
        )
    )
    _inject_publish_failure(monkeypatch, lake["silver"])
    with pytest.raises(InterruptedError):
        intake.merge_into_silver(lake, changes)
    assert_same_rows(lake["silver"].read(), previous_rows)


def test_silver_catalog_table_stays_readable_during_merge(
    spark, tmp_path, database, monkeypatch, changes
):
    lake = Lake(spark, str(tmp_path), database)
    run_sql = spark.sql
    table_shapes = []
    lake["silver"].replace(
        table(spark, [silver_row(customer_id=key) for key in "ABC"], schemas.SILVER)
    )

    def run_sql_and_record_shape(statement: str):
        result = run_sql(statement)
        silver = spark.table(f"{database}.silver_churn_clean")
        table_shapes.append((len(silver.columns), silver.count()))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_shape)
    intake.merge_into_silver(lake, changes)
    assert table_shapes == [(21, 3), (21, 4)]
    assert lake["silver"].read().columns == schemas.SILVER.names
    assert_same_rows(
        lake.report("merge_actions").read(),
        [("A", 2, "updated"), ("new", 5, "inserted")],
    )


def test_explore_writes_only_reports(spark, tmp_path, small_tables):
    lake = Lake(
        spark,
        str(tmp_path),
        None,
        {"silver": table_path(str(small_tables), "silver_subscribers")},
    )
    reports_by_name = reports.explore(lake)
    assert [path.name for path in tmp_path.iterdir()] == ["logs"]
    assert lake.report_names() == sorted(reports_by_name)
    assert all(lake.report(name).read().count() for name in reports_by_name)


def test_bronze_audit_predicts_stage_row_and_column_counts(spark, lake, odd_tables):
    medallion.ingest(
        lake, read_table(spark, str(odd_tables), "legacy_subscribers"), factor=1
    )
    predicted_sizes = collect_by_key(reports.audit_bronze(lake)["stage_sizes"], "stage")
    for result in (medallion.build_silver(lake), *medallion.build_gold(lake)):
        assert predicted_sizes[result.stage][2:] == (
            result.rows_written,
            len(result.rows.columns),
        )


def test_evaluation_reports_match_reference_sql(spark, lake, odd_tables):
    reports_by_name = reports.evaluate_scores(
        lake, read_table(spark, str(odd_tables), "holdout_scores")
    )
    assert_matches_sql(
        reports_by_name["model_curves"], evaluation.ROC_PR_CURVE_SQL, odd_tables
    )
    assert_matches_sql(
        reports_by_name["decile_lift"], evaluation.RISK_DECILE_LIFT_SQL, odd_tables
    )
    assert_matches_sql(
        reports_by_name["best_threshold"], evaluation.BEST_THRESHOLD_SQL, odd_tables
    )

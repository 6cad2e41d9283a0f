"""Test lake zones, catalog tables, CSV I/O, the shared scratch folder and storage settings."""

from __future__ import annotations

from contextlib import suppress
from itertools import product
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col, lit

from holdfast.schemas import build_schema
from holdfast.session import default_options
from holdfast.settings import Settings
from holdfast.sources.csv import read_csv, read_source_csv, write_csv
from holdfast.sources.scratch import materialize, shared_folder
from holdfast.sources.zones import DATABASE_OPTION, Lake, session_lake
from tests.comparing import assert_same_rows
from tests.data_sets import EDGE_CASE_STRINGS
from tests.rows import INF, NAN, collect_column, table


def test_zones_use_fixed_paths_under_lake_root(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/")
    assert lake["bronze"].path == f"file:{tmp_path}/bronze/churn_raw"
    lake.create_zones()
    lake.create_zones()
    assert (tmp_path / "gold" / "churn_kpis").is_dir()
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        lake["kpis"].read()


def test_failed_write_keeps_previous_version_current(spark, lake):
    zone = lake["silver"]
    zone.replace(spark.range(3))
    with pytest.raises(InterruptedError), zone.new_version() as version_dir:
        spark.range(100).write.parquet(version_dir)
        raise InterruptedError
    assert zone.read().count() == 3
    zone.replace(spark.range(5))
    assert zone.read().count() == 5


def test_direct_read_of_zone_path_returns_only_current_version(spark, tmp_path):
    root = tmp_path / "a lake's root 100%"
    for n_rows, should_fail in ((3, False), (100, True), (5, False)):
        zone = Lake(spark, str(root), database=None)["features"]
        with suppress(InterruptedError), zone.new_version() as version_dir:
            spark.range(n_rows).write.parquet(version_dir)
            if should_fail:
                raise InterruptedError
        for recursive in (False, True):
            result = spark.read.parquet(
                f"{root}/gold/churn_features", recursiveFileLookup=recursive
            )
            assert_same_rows(
                result.drop("version"), spark.range(3 if should_fail else n_rows)
            )


def test_zone_can_be_replaced_from_its_own_data(spark, lake):
    lake["silver"].replace(spark.range(3))
    for _ in range(3):
        lake["silver"].replace(lake["silver"].read().withColumn("id", col("id") + 1))
    assert sorted(collect_column(lake["silver"].read(), "id")) == [3, 4, 5]


def test_cleanup_removes_only_old_versions_from_current_run(spark, lake):
    lake["kpis"].replace(spark.range(1))
    first_run_version = lake["kpis"].current()
    second_run_lake = Lake(spark, lake.root, database=None)
    for n_rows in range(4):
        second_run_lake["kpis"].replace(spark.range(n_rows))
    assert len(second_run_lake["kpis"].versions()) == 3
    assert second_run_lake.superseded() == [
        first_run_version,
        second_run_lake["kpis"].versions()[1],
    ]


def test_existing_files_are_read_until_first_publish_and_never_modified(
    spark, tmp_path
):
    external_dir = tmp_path / "elsewhere"
    unversioned_dir = tmp_path / "lake" / "gold" / "churn_features"
    for data_dir in (external_dir, unversioned_dir):
        spark.range(7).write.parquet(str(data_dir))
    snapshot = {
        path: path.read_bytes()
        for data_dir in (external_dir, unversioned_dir)
        for path in data_dir.iterdir()
    }
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        database=None,
        initial={"silver": str(external_dir)},
    )
    for zone in (lake["silver"], lake["features"]):
        assert zone.read().count() == 7
        zone.replace(spark.range(2))
        assert zone.read().count() == 2
    assert {path: path.read_bytes() for path in snapshot} == snapshot


def test_catalog_table_reflects_zone_data_and_schema_changes(spark, tmp_path, database):
    zone = Lake(spark, str(tmp_path / "a lake's root"), database)["kpis"]
    for df in (
        spark.range(3),
        spark.range(5),
        spark.range(2).withColumn("more", lit("x")),
    ):
        zone.replace(df)
        assert_same_rows(spark.sql(f"SELECT * FROM {database}.gold_churn_kpis"), df)
    spark.sql(f"DROP TABLE {database}.gold_churn_kpis")
    assert zone.read().count() == 2


def test_managed_table_with_same_name_is_preserved(spark, tmp_path, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(9).write.saveAsTable(f"{database}.gold_churn_kpis")
    Lake(spark, str(tmp_path), database)["kpis"].replace(spark.range(1))
    table_names = sorted(
        table_info.name
        for table_info in spark.catalog.listTables(database, "gold_churn_kpis*")
    )
    assert [spark.table(f"{database}.{name}").count() for name in table_names] == [1, 9]


def test_csv_round_trip_preserves_strings_and_reads_empty_as_null(spark, tmp_path):
    schema = build_schema(["first", "second"])
    records = [*product(EDGE_CASE_STRINGS, repeat=2), ("first", "second")]
    write_csv(table(spark, records, schema).repartition(12), str(tmp_path / "csv"))
    expected = [[value or None for value in record] for record in records]
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), schema, line_breaks=True), expected
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), line_breaks=True), expected)


def test_csv_round_trip_preserves_numeric_edge_cases(spark, tmp_path):
    records = list(
        product(
            [None, 0, 2**63 - 1, -(2**63)],
            [None, NAN, INF, -INF, 0.1 + 0.2, 5e-324, 1e308],
        )
    )
    df = table(spark, records, "whole bigint, fraction double")
    write_csv(df, str(tmp_path / "csv"))
    result = read_csv(spark, str(tmp_path / "csv"), df.schema).collect()
    assert sorted(repr(tuple(row)) for row in result) == sorted(map(repr, records))


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("second,first\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), build_schema(["first", "second"])).collect()


def test_read_source_csv_preserves_header_and_blank_totals(spark, tmp_path):
    (tmp_path / "source.csv").write_text(
        "customerID,tenure,MonthlyCharges,TotalCharges\r\nA,0,29.85, \r\n"
    )
    source_df = read_source_csv(spark, str(tmp_path / "source.csv"))
    assert source_df.first().asDict() == {
        "customerID": "A",
        "tenure": 0.0,
        "MonthlyCharges": 29.85,
        "TotalCharges": " ",
    }


def test_large_source_csv_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    (tmp_path / "source.csv").write_text(
        "customerID,tenure\n" + "".join(f'"A,{n}",{n}\n' for n in range(5_000))
    )
    source_df = read_source_csv(spark, str(tmp_path))
    assert source_df.rdd.getNumPartitions() > 5
    assert_same_rows(source_df, [(f"A,{n}", float(n)) for n in range(5_000)])


@pytest.mark.parametrize(
    ("line", "values"), [('"A\nB",x', ("A\nB", "x")), ('A,"x\ny"', ("A", "x\ny"))]
)
def test_multiline_source_csv_requires_line_breaks_option(
    spark, tmp_path, line, values
):
    (tmp_path / "source.csv").write_text(f"customerID,note\n{line}\n")
    assert_same_rows(read_source_csv(spark, str(tmp_path), line_breaks=True), [values])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_source_csv(spark, str(tmp_path)).collect()


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 10


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_default_options_respect_session_config_and_reset_on_exit(spark, configure):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure(configured_key, "7")
    with default_options(spark, {configured_key: "1", unset_key: "2"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("7", "2")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "7",
        None,
    )


def test_settings_load_from_environment_and_hide_secrets_in_repr():
    # Dummy credentials for testing only.
    secrets = dict.fromkeys(
        ["AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY", "AWS_SESSION_TOKEN"], "made-up"
    )
    storage_env = {
        "HOLDFAST_ROOT": "s3a://bucket",
        "AWS_ENDPOINT_URL": "https://storage.example",
    }
    settings = Settings.from_environment(
        {**storage_env, **secrets, "HOLDFAST_FACTOR": "3"}
    )
    assert (settings.root, settings.factor, settings.database) == (
        "s3a://bucket",
        3,
        "churn_db",
    )
    assert "made-up" not in repr(settings)
    assert settings.s3_options()["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert (
        "Temporary"
        in settings.s3_options()["spark.hadoop.fs.s3a.aws.credentials.provider"]
    )
    assert Settings.from_environment({}).s3_options() == {}


def test_scratch_tables_are_replaced_after_shared_folder_changes(
    spark, tmp_path, database, configure
):
    configure(DATABASE_OPTION, database)
    for n_rows in (1, 2):
        with patch(
            "holdfast.sources.scratch.shared_folder",
            return_value=str(tmp_path / f"shared {n_rows}"),
        ):
            session_lake(spark)["kpis"].replace(spark.range(n_rows))
        assert spark.table(f"{database}.gold_churn_kpis").count() == n_rows


def test_session_lake_preserves_tables_of_lake_rooted_in_shared_folder(
    spark, database, configure
):
    configure(DATABASE_OPTION, database)
    Lake(spark, f"{shared_folder(spark)}/{database}", database)["kpis"].replace(
        spark.range(1)
    )
    session_lake(spark)["kpis"].replace(spark.range(2))
    assert spark.table(f"{database}.gold_churn_kpis").count() == 1
    assert spark.table(f"{database}_scratch.gold_churn_kpis").count() == 2


def test_materialize_uses_checkpoint_dir_changed_at_runtime(spark, tmp_path, configure):
    initial_df = materialize(spark.range(3))
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", f"{tmp_path}/named late/")
    new_dfs = [materialize(initial_df) for _ in range(2)]
    (checkpoint_dir,) = (tmp_path / "named late").iterdir()
    assert len(list(checkpoint_dir.glob("rdd-*"))) == 2
    assert [df.count() for df in (initial_df, *new_dfs)] == [3, 3, 3]

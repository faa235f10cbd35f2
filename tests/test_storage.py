"""Catalog storage, CSV exports, JDBC, streaming restarts and incremental merges."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from citaflow.sources.catalog import Catalog, layer_name, publish_to_layer
from citaflow.streaming.incremental import last_applied
from tests import fixtures as fx


def test_store_table_replaces_never_appends(spark):
    cat = Catalog(spark)
    df = spark.range(5)
    cat.store_table(df, "replace_me", "scratch")
    cat.store_table(df, "replace_me", "scratch")
    assert cat.read("replace_me", "scratch").count() == 5
    assert cat.kind("replace_me", "scratch") == "table"


def test_view_over_table_and_layers(spark):
    cat = Catalog(spark)
    cat.store_table(spark.range(3), "base", "Scratch ")
    view = cat.store_view(f"SELECT id * 2 AS x FROM {cat.qualified('base', 'scratch')}", "doubled", "scratch")
    assert sorted(r.x for r in view.collect()) == [0, 2, 4]
    assert cat.kind("doubled", "scratch") == "view"
    assert layer_name(None) == "default" and layer_name(" Fleets ") == "fleets"
    publish_to_layer(spark, spark.range(2), "listing", "fleets")
    assert spark.table("fleets.listing").count() == 2


def _write(path, text, bom=False):
    with open(path, "w", encoding="utf-8", newline="") as f:
        if bom:
            f.write("\ufeff")
        f.write(text)


def _landing(spark, rows, folder, files):
    """Write each chunk of rows as one arriving Parquet file (skipping existing ones)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("id", pa.int64()), ("first_name", pa.string()),
                        ("last_name", pa.string()), ("is_active", pa.int32()),
                        ("created_at", pa.timestamp("us"))])
    for i, chunk in enumerate(files):
        path = os.path.join(folder, f"part{i}.parquet")
        if not os.path.exists(path):
            cols = list(zip(*[rows[j] for j in chunk]))
            pq.write_table(pa.table([list(c) for c in cols], schema=schema), path)
            # Files arrive in order: the stream source orders them by modification time.
            os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def test_layer_names_are_validated(spark):
    from citaflow.session import ensure_checkpoint_dir

    assert ensure_checkpoint_dir(spark)
    with pytest.raises(ValueError):
        layer_name("bad-name")


def test_export_replaces_only_the_years_present(spark):
    from citaflow.plans.accounts import export_users_by_year

    folder = tempfile.mkdtemp(prefix="citaflow-export-") + "/users"
    users = spark.createDataFrame(fx.USERS, fx.USERS_SCHEMA)
    export_users_by_year(users, folder)
    # A second run with only the 2020 accounts, one of them changed.
    changed = users.filter(F.year("created_at") == 2020).withColumn("first_name", F.lit("New"))
    export_users_by_year(changed, folder)
    back = spark.read.parquet(folder)
    assert back.count() == len(fx.USERS)
    names = {r.id: r.first_name for r in back.collect()}
    assert names[2] == "New" and names[4] == "Gama " and names[1] == "Admin"
    assert back.filter(F.col("request_year").isNull()).count() == 1


def test_jobs_run_when_unrelated_raw_tables_are_missing(spark):
    import shutil

    from citaflow.jobs.accounts import requests_by_year_status_job
    from citaflow.sources.tables import table_path
    from tests.helpers import scale_dir

    folder = tempfile.mkdtemp(prefix="citaflow-partial-")
    # Only the account table is present in this folder.
    shutil.copy(table_path(scale_dir("sf0.001"), "portal_users"), table_path(folder, "portal_users"))
    assert requests_by_year_status_job(spark, folder).count() > 0


def test_open_result_survives_its_tables_replacement(spark):
    cat = Catalog(spark)
    opened = cat.store_table(spark.range(5), "held", "scratch")
    by_name = cat.read("held", "scratch")
    cat.store_table(spark.range(7), "held", "scratch")
    assert (opened.count(), by_name.count(), cat.read("held", "scratch").count()) == (5, 5, 7)
    assert cat.remove_replaced("held", "scratch") == 1
    assert cat.read("held", "scratch").count() == 7


def test_jobs_at_once_and_files_that_arrive_between_them(spark, tmp_path):
    import shutil
    from concurrent.futures import ThreadPoolExecutor

    from citaflow.jobs import accounts, analyses, warehouse
    from tests.helpers import scale_dir

    folder = tmp_path / "raw"
    shutil.copytree(scale_dir(), folder)
    folder.chmod(0o755)
    jobs = [warehouse.appointment_fact_job, analyses.profit_forecast_job, analyses.profit_regression_fit_job, analyses.annual_profit_job] * 2
    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(lambda job: job(spark, str(folder)).count(), jobs))

    table = folder / "portal_users.parquet"
    table.rename(folder / "first")
    table.mkdir()
    shutil.copy(folder / "first", table / "a.parquet")
    before = accounts.requests_by_year_status_job(spark, str(folder)).agg({"requests": "sum"}).first()[0]
    shutil.copy(folder / "first", table / "b.parquet")
    assert accounts.requests_by_year_status_job(spark, str(folder)).agg({"requests": "sum"}).first()[0] == 2 * before


def test_replaced_versions_are_deleted_after_a_while(spark):
    import pathlib

    from citaflow.sources.catalog import KEEP_SETTING

    cat = Catalog(spark)
    folder = pathlib.Path(cat.layer_location("scratch").removeprefix("file:"))
    spark.conf.set(KEEP_SETTING, "0")
    try:
        for size in range(4):
            cat.store_table(spark.range(size), "short_lived", "scratch")
    finally:
        spark.conf.unset(KEEP_SETTING)
    assert len(list(folder.glob("short_lived-*"))) == 1
    assert spark.table("scratch.short_lived").count() == 3


def test_opening_the_service_dimension_starts_no_spark_job(spark):
    from citaflow.jobs.warehouse import service_dimension_job
    from tests.helpers import scale_dir

    spark.sparkContext.setJobGroup("opening", "")
    try:
        dimension = service_dimension_job(spark, scale_dir())
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("opening")
        assert dimension.count() > 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

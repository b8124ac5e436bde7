"""Table creation, idempotent batch loads, the quarantine load and the report job."""

from __future__ import annotations

import contextlib
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from bazaar.functions.workspace import STATE_SETTING
from bazaar.plans import report
from bazaar.sources.catalog import check_readable, default_batch_id, loaded_tables, read_quarantine
from bazaar.sources.schema import PRIMARY_KEYS, TABLE_NAMES, string_columns, string_limit
from bazaar.sources.tables import catalog_tables, load_tables
from bazaar.streaming.totals import streaming_order_status_counts
from tests.helpers import normalized
from tests.test_plans import plan_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def file_rows(folder: str, table: str) -> int:
    return pq.ParquetFile(f"{folder}/{table}.parquet").metadata.num_rows


def test_create_is_repeatable(spark):
    location = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    first = report.create_tables_job(spark, "unused", location)
    second = report.create_tables_job(spark, "unused", location)
    assert sorted(r.table_name for r in first.collect()) == sorted(TABLE_NAMES)
    assert first.collect() == second.collect()


def test_load_once_per_batch(spark, folder):
    location = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    first = {r.table_name: r.rows_loaded for r in report.load_job(spark, folder, location).collect()}
    assert first == {t: file_rows(folder, t) for t in TABLE_NAMES}
    again = {r.table_name: r.rows_loaded for r in report.load_job(spark, folder, location).collect()}
    assert again == {t: 0 for t in TABLE_NAMES}
    tables = loaded_tables(spark, f"{location}/tables")
    for name, df in tables.items():
        assert df.count() == file_rows(folder, name)
        assert df.columns == pq.read_schema(f"{folder}/{name}.parquet").names
    # A new batch id appends the rows a second time.
    report.load_job(spark, folder, location, batch_id="second")
    assert loaded_tables(spark, f"{location}/tables").payments.count() == 2 * file_rows(folder, "payments")


def test_catalog_tables_see_loaded_rows(spark, folder):
    location = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    report.load_job(spark, folder, location)
    database = report._database_for(location)
    assert spark.table(f"`{database}`.`sellers`").count() == file_rows(folder, "sellers")
    assert catalog_tables(spark, database).payments.count() == file_rows(folder, "payments")


def test_quarantine_splits_every_row_once(spark, folder):
    location = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp")
    first = {r.table_name: (r.accepted_rows, r.rejected_rows) for r in report.quarantine_job(spark, folder, location).collect()}
    again = {r.table_name: (r.accepted_rows, r.rejected_rows) for r in report.quarantine_job(spark, folder, location).collect()}
    assert first == again
    raw = pq.read_table
    for table in TABLE_NAMES:
        accepted, rejected = first[table]
        assert accepted + rejected == file_rows(folder, table)
        data = raw(f"{folder}/{table}.parquet").to_pandas()
        bad = None
        for c in string_columns(table):
            over = data[c].str.len() > string_limit(table, c)
            bad = over if bad is None else bad | over
        key = PRIMARY_KEYS.get(table)
        if key:
            counts = data[key].map(data[key].value_counts())
            bad = bad | data[key].isna() | (counts >= 2)
        assert rejected == int(bad.fillna(False).sum())
        assert read_quarantine(spark, f"{location}/tables", table).count() == rejected
    assert loaded_tables(spark, f"{location}/tables").customers.count() == first["customers"][0]


def test_report_writes_every_analysis(spark, folder):
    location = tempfile.mkdtemp(prefix="report-", dir="/tmp")
    first = {r.analysis_name: r.rows_written for r in report.marketplace_report(spark, folder, location).collect()}
    assert list(first) == list(report.REPORT_ANALYSES)
    direct = load_tables(spark, folder)
    for name, analysis in report.REPORT_ANALYSES.items():
        assert first[name] == analysis(direct).count(), name
    again = {r.analysis_name: r.rows_written for r in report.marketplace_report(spark, folder, location).collect()}
    assert again == first
    name = "monthly_revenue"
    assert len(os.listdir(f"{location}/results/{name}")) == 2
    stored = report.read_result(spark, location, name)
    assert normalized(map(tuple, stored.collect())) == normalized(map(tuple, report.REPORT_ANALYSES[name](direct).collect()))
    with pytest.raises(ValueError, match="has written unknown"):
        report.read_result(spark, location, "unknown")


def test_report_analyses_start_from_shared_results(spark, sf0001):
    t = load_tables(spark, sf0001)
    shared = [df.persist() for df in report.shared_results(t)]
    try:
        plans = {name: plan_of(analysis(t)) for name, analysis in report.REPORT_ANALYSES.items()}
    finally:
        for df in shared:
            df.unpersist()
    reading = {name for name, plan in plans.items() if "InMemoryTableScan" in plan}
    assert reading >= {
        "top_sales_months",
        "category_price_spread",
        "payment_mix_by_order_value",
        "category_price_stats",
        "seasonal_sales",
        "monthly_revenue",
        "top_customers_by_avg_value",
        "monthly_growth_by_payment_type",
    }


def test_report_keeps_no_shared_results(spark, sf0001, monkeypatch):
    def fail(t):
        raise ArithmeticError

    for analyses in ({"monthly_revenue": report.REPORT_ANALYSES["monthly_revenue"]}, {"failing": fail}):
        monkeypatch.setattr(report, "REPORT_ANALYSES", analyses)
        with contextlib.suppress(ArithmeticError):
            report.marketplace_report(spark, sf0001, tempfile.mkdtemp(prefix="shared-", dir="/tmp"))
        assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("job", [report.load_job, report.quarantine_job])
def test_a_load_stopped_before_its_ledger_entry_adds_nothing_twice(spark, sf0001, job):
    complete, stopped = (tempfile.mkdtemp(prefix="stopped-", dir="/tmp") for _ in range(2))
    first = {r[0]: tuple(r[1:]) for r in job(spark, sf0001, complete).collect()}
    # What a run leaves that stopped while it wrote payments: sellers in place, payments staged.
    shutil.copytree(f"{complete}/tables/sellers", f"{stopped}/tables/sellers")
    shutil.copytree(f"{complete}/tables/payments", f"{stopped}/tables/_staging/unfinished")
    again = {r[0]: tuple(r[1:]) for r in job(spark, sf0001, stopped).collect()}
    assert again == first
    for name, df in loaded_tables(spark, f"{stopped}/tables").items():
        assert df.count() == first[name][0], name


def test_new_files_make_a_new_batch(spark, sf0001):
    parts = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    sellers = spark.read.parquet(f"{sf0001}/sellers.parquet")
    sellers.write.parquet(f"{parts}/sellers.parquet")
    first = default_batch_id(spark, parts)
    assert default_batch_id(spark, parts) == first
    sellers.write.mode("append").parquet(f"{parts}/sellers.parquet")
    assert default_batch_id(spark, parts) != first


def test_a_missing_or_mistyped_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="columns-", dir="/tmp")
    payments = spark.read.parquet(f"{sf0001}/payments.parquet")
    payments.drop("payment_value").write.parquet(f"{folder}/payments.parquet")
    with pytest.raises(ValueError, match="no column payment_value"):
        check_readable(spark, folder, "payments")
    sellers = spark.read.parquet(f"{sf0001}/sellers.parquet")
    sellers.withColumn("seller_zip_code_prefix", sellers.seller_zip_code_prefix.cast("string")).write.parquet(f"{folder}/sellers.parquet")
    with pytest.raises(ValueError, match="declared int"):
        check_readable(spark, folder, "sellers")


def test_jobs_go_on_in_the_state_folder(spark, sf0001):
    spark.conf.set(STATE_SETTING, tempfile.mkdtemp(prefix="state-", dir="/tmp"))
    try:
        assert all(r.rows_loaded for r in report.load_job(spark, sf0001).collect())
        assert not any(r.rows_loaded for r in report.load_job(spark, sf0001).collect())
        first, again = (sorted(streaming_order_status_counts(spark, sf0001).collect(), key=str) for _ in range(2))
        assert first == again
    finally:
        spark.conf.unset(STATE_SETTING)

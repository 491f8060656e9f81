"""Readers and writers round-trip through fresh folders; approximate profiles stay in bounds."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ticketlens.plans import dashboard_sheets as ds
from ticketlens.plans import ticket_reports as tr
from ticketlens.schema import EXTRACT_SCHEMA, TICKET_COLUMNS
from ticketlens.sources.storage import find_kept, fresh_path
from ticketlens.sources.tables import (
    load_or_compute,
    load_tickets,
    read_csv_inferred,
    read_sample_csv,
    read_table,
    read_written_csv,
    save_table,
    write_csv,
    write_extract,
)

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_tickets_csv_round_trip_keeps_types_and_blanks(spark):
    tickets = read_table(spark, BASE, "tickets")
    path = fresh_path(spark, "test", "tickets_csv")
    write_csv(tickets, path)
    back = read_written_csv(spark, path, load_tickets(spark, f"{BASE}/tickets.parquet").schema)
    cols = ["ticket_number", "issue_date", "zipcode", "notice_level", "fine_level2_amount", "geocoded_lat", "year"]
    assert _sorted(back, cols) == _sorted(tickets, cols)
    assert back.where(F.col("notice_level") == "").count() == tickets.where(F.col("notice_level") == "").count() > 0


def test_load_tickets_from_headed_csv(spark):
    tickets = read_table(spark, BASE, "tickets").limit(200)
    path = fresh_path(spark, "test", "plain_csv")
    tickets.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    loaded = load_tickets(spark, path, fmt="csv")
    assert loaded.columns == TICKET_COLUMNS
    assert dict(loaded.dtypes)["fine_level1_amount"] == "decimal(12,2)"
    assert loaded.count() == 200
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["year"] == "int"


def test_sample_csv_reads_declared_types(spark):
    extract = read_table(spark, BASE, "ticket_extract")
    path = fresh_path(spark, "test", "extract_csv")
    extract.write.option("header", True).csv(path)
    back = read_sample_csv(spark, path)
    assert back.schema == EXTRACT_SCHEMA
    cols = ["target", "zipcode", "fine_level1_amount", "year", "community_area_name"]
    assert _sorted(back, cols) == _sorted(extract, cols)


def test_cached_result_is_reused(spark, tmp_path):
    source, name = f"{tmp_path}/source", os.urandom(4).hex()
    spark.range(3).write.parquet(source)
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([("Paid", len(calls))], "target string, count long")

    load = lambda: _sorted(load_or_compute(spark, name, source, build), ["target", "count"])
    assert load() == load() == [("Paid", 1)]  # each build counts one more, but only the first is written
    done, new = find_kept(spark, name, source)
    assert os.path.exists(done.removeprefix("file:") + "/_SUCCESS") and new != done
    spark.range(4).write.mode("append").parquet(source)
    assert load() == [("Paid", 3)]  # the source has changed


def test_queue_distribution_second_run_reads_saved_csv(spark):
    first = _sorted(tr.queue_distribution(spark, BASE), ["ticket_queue", "count", "percentage"])
    again = tr.queue_distribution(spark, BASE)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "csv" in plan.lower() and "tickets.parquet" not in plan
    assert _sorted(again, ["ticket_queue", "count", "percentage"]) == first


def test_save_table_refuses_to_overwrite(spark):
    path = fresh_path(spark, "test", "ctas")
    df = spark.range(3)
    save_table(df, path)
    with pytest.raises(Exception):
        save_table(df, path)


def test_extract_snapshot_is_partitioned_and_pruned(spark):
    path = fresh_path(spark, "test", "snapshot")
    write_extract(read_table(spark, BASE, "ticket_extract"), path)
    assert any(name.startswith("year=") for name in os.listdir(path.replace("file:", "")))
    plan = spark.read.parquet(path).where(F.col("year") == 2017)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    snap = ds.load_dashboard_extract(spark, BASE)
    assert snap.count() == read_table(spark, BASE, "ticket_extract").count()
    later = ds.cross_filtered_rows(spark, BASE)._jdf.queryExecution().executedPlan().toString()
    assert "extract_snapshot" in later and "ticket_extract.parquet" not in later


def test_approx_profile_within_bounds(spark):
    got = {r.column_name: r for r in tr.approx_column_profile(spark, BASE).collect()}
    assert list(got) == TICKET_COLUMNS
    con = duckdb.connect()
    for c in TICKET_COLUMNS:
        exact, nulls = con.execute(
            f"SELECT count(DISTINCT {c}), count(*) - count({c}) FROM '{BASE}/tickets.parquet'").fetchone()
        r = got[c]
        assert r.null_count == nulls and r.has_nulls == (nulls > 0)
        if exact <= 100:
            assert r.approx_distinct == exact, c
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact, c


def test_approx_plates_within_bounds(spark):
    got = {r.community_area_name: r for r in tr.approx_distinct_plates_by_area(spark, BASE).collect()}
    exact = duckdb.connect().execute(
        f"SELECT community_area_name, count(DISTINCT ticket_number), count(DISTINCT license_plate_number) "
        f"FROM '{BASE}/tickets.parquet' GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for area, tickets, plates in exact:
        assert got[area].tickets == tickets
        assert abs(got[area].approx_plates - plates) <= 0.05 * plates

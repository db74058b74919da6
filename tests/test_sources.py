"""Readers and writers round-trip exactly on small made-up files."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tableworks.operators.relational import series
from tableworks.plans import funds, telemetry
from tableworks.plans.lending_model import LOAN_TXNS
from tableworks.sources import catalog
from tableworks.sources.files import read_csv, read_json_drop, read_report_lines
from tableworks.sources.sinks import write_csv, write_partitioned


def test_json_drop_reads_only_its_day(spark, scratch):
    # Made-up transaction drops for two days, one JSON array per file.
    for day, tid in (("20250107", 1), ("20250108", 2)):
        os.makedirs(os.path.join(scratch, day))
        rows = [{"transaction_id": tid, "user_id": 1, "loan_id": 9, "amount": 10.25,
                 "transaction_type": "Repay", "transaction_date": "2025-01-07 10:00:00",
                 "business_date": f"{day[:4]}-{day[4:6]}-{day[6:]}"}]
        with open(os.path.join(scratch, day, f"loan_txns_{day}.json"), "w") as fh:
            json.dump(rows, fh, indent=2)
    got = read_json_drop(spark, scratch, "loan_txns", dt.date(2025, 1, 8), LOAN_TXNS.schema).collect()
    assert [r.transaction_id for r in got] == [2]
    assert str(got[0].amount) == "10.25"


def test_csv_keeps_empty_text_apart_from_null(spark, scratch):
    rows = [(dt.datetime(2024, 3, 1), "GEN_W", "", "d1"), (dt.datetime(2024, 3, 1), "GEN_W", None, "d1"),
            (dt.datetime(2024, 3, 1), "GEN_W", " 1,5 ", None)]
    df = spark.createDataFrame(rows, telemetry.LANDING_SCHEMA)
    write_csv(df, os.path.join(scratch, "land"))
    back = read_csv(spark, os.path.join(scratch, "land", "*.csv"), telemetry.LANDING_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_report_files_land_as_reports(spark, scratch):
    # Made-up report files; the file's modification time is when it was fetched.
    for rid in (3, 4):
        path = os.path.join(scratch, f"report_{rid}.txt")
        with open(path, "w", newline="") as fh:
            fh.write("Scheme Code;Name;a;b;c;d;e;Date\r\nEquity Schemes\r\nX Mutual Fund\r\n"
                     f"{rid}00;Fund {rid};;;1.5;;;07-Jan-2025\r\n")
        stamp = time.mktime((2025, 1, 8, 9, rid, 0, 0, 0, 0))
        os.utime(path, (stamp, stamp))
    reports = funds.landed_reports(spark, os.path.join(scratch, "report_*.txt"))
    assert sorted(r.report_id for r in reports.collect()) == [3, 4]
    codes = sorted(r.scheme_code for r in funds.records_from_reports(reports).collect())
    assert codes == [300, 400]
    assert read_report_lines(spark, os.path.join(scratch, "report_3.txt")).count() == 1


def test_catalog_table_created_once_and_partition_pruned(spark, scratch):
    schema = funds.FACT_SCHEMA
    catalog.ensure_table(spark, "fact_probe", schema, location=os.path.join(scratch, "fact"),
                         partition_by=["record_date"])
    catalog.ensure_table(spark, "fact_probe", schema, location=os.path.join(scratch, "fact"),
                         partition_by=["record_date"])
    rows = spark.createDataFrame([(1, 1, "a", "b", None, None, None, dt.date(2025, 1, 2))], schema)
    catalog.insert(rows, "fact_probe")
    assert spark.table("fact_probe").count() == 1
    spark.sql("DROP TABLE fact_probe")
    write_partitioned(rows, os.path.join(scratch, "parts"), "record_date")
    df = spark.read.parquet(os.path.join(scratch, "parts")).filter(F.col("record_date") == "2025-01-02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(record_date" in plan


def test_recursive_series(spark):
    assert [r.nums for r in series(spark, 1, 10).collect()] == list(range(1, 11))
    assert series(spark, 1, 1000).count() == 1000


def test_staged_upsert_statements():
    from tableworks.sources.jdbc import upsert_sql

    delete, insert = upsert_sql("user_loans", "user_loans_staging", ["loan_id", "user_id"], ["loan_id", "user_id", "status"])
    assert delete == (
        "DELETE FROM user_loans t WHERE EXISTS (SELECT 1 FROM user_loans_staging s "
        "WHERE t.loan_id = s.loan_id AND t.user_id = s.user_id)"
    )
    assert insert == (
        "INSERT INTO user_loans (loan_id, user_id, status) SELECT DISTINCT loan_id, user_id, status FROM user_loans_staging"
    )

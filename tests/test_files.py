"""CSV loads and fallback reads on files written by the test."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import types as T

from pesaflow.operators.agents import AGENT_FILE_COLUMNS, agent_file_totals
from pesaflow.sources.files import csv_full_load, table_scan_with_fallback
from pesaflow.sources.headed import read_headed_files

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DoubleType()),
                       T.StructField("name", T.StringType())])


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_full_load_replaces_the_table(spark):
    folder = tempfile.mkdtemp(prefix="pesaflow-files-")
    first = _write(folder, "a.csv", "id,amount,name\n1,10.5,x\n2,oops,y\n")
    target = os.path.join(folder, "raw")
    rows = sorted(tuple(r) for r in csv_full_load(spark, first, SCHEMA, target).collect())
    assert rows == [(1, 10.5, "x"), (2, None, "y")]
    second = _write(folder, "b.csv", "id,amount,name\n3,1.0,z\n")
    assert [tuple(r) for r in csv_full_load(spark, second, SCHEMA, target).collect()] == [(3, 1.0, "z")]


def test_fallback_order(spark):
    folder = tempfile.mkdtemp(prefix="pesaflow-files-")
    snap = _write(folder, "snap.csv", "id,amount,name\n7,1.5,s\n")
    table = os.path.join(folder, "table")
    spark.createDataFrame([(1, 2.0, "t")], SCHEMA).write.parquet(table)
    assert table_scan_with_fallback(spark, table, snap, SCHEMA).collect()[0].name == "t"
    missing = os.path.join(folder, "missing")
    assert table_scan_with_fallback(spark, missing, snap, SCHEMA).collect()[0].name == "s"
    assert table_scan_with_fallback(spark, missing, os.path.join(folder, "nope.csv"), SCHEMA).count() == 0


def test_files_of_two_layouts(spark):
    folder = tempfile.mkdtemp(prefix="pesaflow-files-")
    os.mkdir(os.path.join(folder, "later"))
    # made-up agent extracts for the test, in two layouts
    _write(folder, "a.csv", 'agent_id,county,float_balance\n1,"Ann, ""A""\nB",10\n2,,20\n')
    _write(folder, "later/b.csv", 'Float_Balance,AGENT_ID, County \n30.5,3,""\n')
    _write(folder, "c.csv", "Transaction_ID,agent_id,transaction_amount\nT1,1,5.10\n,1,7\nT3,,9\n")
    _write(folder, "only_header.csv", "agent_id,county\n")
    _write(folder, "_SUCCESS", "")
    _write(folder, ".hidden.csv", "agent_id\n99\n")
    rows = read_headed_files(spark, folder, ["agent_id", "county", "float_balance"]).collect()
    assert Counter((r.agent_id, r.county, r.float_balance) for r in rows) == Counter([
        (None, None, None), ("1", 'Ann, "A"\nB', "10"), ("1", None, None), ("1", None, None), ("2", None, "20"), ("3", "", "30.5")])
    assert {tuple(r.file_header) for r in rows if r.source_file.endswith("b.csv")} == {("float_balance", "agent_id", "county")}
    totals = {(r.layout, r.agent_id): tuple(r)[2:] for r in agent_file_totals(read_headed_files(spark, folder, AGENT_FILE_COLUMNS)).collect()}
    assert totals == {("agents", "1"): (1, 0, 0, 10), ("agents", "2"): (1, 0, 0, 20), ("agents", "3"): (1, 0, 0, Decimal("30.5")),
                      ("transactions", "1"): (2, 1, Decimal("12.10"), 0)}


def test_trade_benchmark_export(spark):
    from pesaflow.sources.files import latest_year_benchmark
    folder = tempfile.mkdtemp(prefix="pesaflow-files-")
    # made-up export for the test: a preamble, then the table
    text = ("Trade statistics\nList of products imported by Kenya\nUnit : US Dollar thousand\n\n"
            '"Code","Product label","Value in 2022","Value in 2023"\n'
            '"0303","Fish, frozen","1,000","2,000"\n"8703","Motor cars","5","10"\n')
    path = _write(folder, "export.csv", text)
    got = {r.hs_code: r for r in latest_year_benchmark(spark, path).collect()}
    assert set(got) == {"0303", "8703"}
    assert got["0303"].year == 2023 and got["0303"].commodity == "Fish, frozen"
    assert abs(got["0303"].value_m_kes - 260.0) < 1e-9 and abs(got["0303"].duty_m_kes - 65.0) < 1e-9
    assert got["8703"].origin_country == "World"

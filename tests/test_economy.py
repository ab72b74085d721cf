"""Exact allocation, and the VAT gap by industry against the collected totals."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from pesaflow.functions.allocation import share_out
from pesaflow.operators.fiscal import latest_collections
from pesaflow.plans import finance
from pesaflow.session import new_location
from pesaflow.sources.files import read_csv
from pesaflow.sources.sinks import export_snapshot, same_rows
from pesaflow.sources.tables import read_table


def test_parts_add_up_and_go_to_the_largest_remainders(spark):
    rng = random.Random(4)
    rows = [(g, i, total, rng.choice([None, 0.0, -1.0, 1.0, 1.0, rng.random()])) for g, total in enumerate(
        ["0.01", "100.00", "-33.34", "9999999999999.99", "0.00", None]) for i in range(7)]
    df = spark.createDataFrame(rows, "g int, i int, total string, weight double").withColumn("total", F.col("total").cast("decimal(18,2)"))
    parts = defaultdict(dict)
    for r in share_out(df, ["g"], "total", "weight", ["i"], "part").collect():
        parts[r.g][r.i] = r.part
    for g, found in parts.items():
        total = next(t for k, _, t, _ in rows if k == g)
        if total is None:
            assert set(found.values()) == {None}
            continue
        weights = [Fraction(round(max(0, w or 0) * 10**6)) for k, _, _, w in rows if k == g]
        cents = abs(int(Decimal(total) * 100))
        exact = [cents * w / sum(weights) for w in weights]
        want = [int(x) for x in exact]
        for i in sorted(range(7), key=lambda i: (want[i] - exact[i], i))[:cents - sum(want)]:
            want[i] += 1
        sign = -1 if total.startswith("-") else 1
        assert [found[i] for i in range(7)] == [Decimal(sign * n) / 100 for n in want] and sum(found.values()) == Decimal(total)
    none = spark.createDataFrame([(1, 5.0, 0.0)], "g int, total double, weight double")
    assert share_out(none, ["g"], "total", "weight", [], "part").first().part is None


def test_vat_gap(spark, sf_small):
    rows = finance.vat_gap(spark, sf_small).collect()
    heads = latest_collections(read_table(spark, sf_small, "tax_collections")).where(F.col("tax_head").isin("vat_domestic", "vat_imports"))
    collected = {r.year: r.total for r in heads.groupBy("year").agg(F.sum("actual_m_kes").alias("total")).collect()}
    paid = defaultdict(Decimal)
    for r in rows:
        paid[r.year] += r.paid_vat_m_kes
        assert r.gap_m_kes == r.potential_vat_m_kes - r.paid_vat_m_kes
        assert abs(r.potential_vat_m_kes - r.value_added_m_kes * Decimal("0.16")) <= Decimal("0.01")
        assert (r.efficiency_change is None) == (r.year == 2021)
    assert set(paid) == {2021, 2022, 2023} and all(paid[y] == collected[y] for y in paid)
    assert len(rows) == 3 * len(finance.INDUSTRY_SHARES)


def test_vat_gap_on_odd_rows(spark, odd_dir):
    assert finance.vat_gap(spark, odd_dir).where("paid_vat_m_kes < 0 or efficiency is null").count() == 0


def test_snapshots_load_back(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = finance.fiscal_snapshots(spark, folder).collect()
        assert {r.mart for r in rows} == set(finance.SNAPSHOT_MARTS) and all(r.restored for r in rows)
        assert next(r.row_count for r in rows if r.mart == "duty_collection") == finance.duty_collection(spark, folder).count()


def test_snapshots_keep_odd_text_and_replace_earlier_ones(spark):
    at = new_location(spark, "test/snapshot")
    text = [None, "", " padded ", 'a "b", c', "two\nlines\r\n", "\\N", "007", "\\", '"', "ü,漢", "\t", "null", "text"]
    rows = spark.createDataFrame([(t, 0.1 + i, i) for i, t in enumerate(text)] + [(None, None, None), ("", 1e-300, 1)] * 2, "t string, d double, i int")
    for _ in range(2):
        loaded = read_csv(spark, export_snapshot(rows, at), rows.schema)
        assert tuple(same_rows(rows, loaded).first()) == (17, True)
    assert not same_rows(rows, loaded.distinct()).first().restored and not same_rows(rows.where("i = 3"), rows.where("i = 4")).first().restored

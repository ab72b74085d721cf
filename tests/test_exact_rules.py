"""Rules where a small slip changes a result: rounding, whole-text patterns, strict JSON, late data.

All messages and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pesaflow.functions.columns import is_valid_phone
from pesaflow.operators import forecast, payments, quality, reports, stk
from pesaflow.session import new_location
from pesaflow.sources.tables import read_table
from pesaflow.streaming import payments as streams
from pesaflow.streaming.tables import read_latest


def test_only_whole_phones_are_valid(spark):
    rows = [("254712345678", True), ("254712345678\n", False), ("2547123456789", False), (None, False)]
    df = spark.createDataFrame(rows, "phone string, want boolean")
    assert df.where(is_valid_phone("phone") != F.col("want")).count() == 0


def test_payloads_are_single_objects(spark):
    rows = [('{"a":1}', True), (' {"a":{"b":[1]}} \n', True), ('{"a":1} x', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
            ("[1]", False), ("", False), (None, False), ('{"a":', False), ("\t\r\n{}", True), ("\u00a0{}", False), ("\x0b{}", False), ('"{"', False), ("{", False)]
    parsed = payments.parse_payloads(spark.createDataFrame(rows, "payload string, want boolean"))
    assert [r.payload_ok for r in parsed.collect()] == [r.want for r in parsed.collect()]
    # One reading to check the payload, and one for its fields.
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("JsonExpressionUtils") + plan.count("from_json") == 2


def test_amounts_of_any_shape_are_redacted(spark):
    cases = {'{"Amounts":[1,2],"x":3}': '{"Amounts":"[AMOUNT_REDACTED]","x":3}',
             '{"amount":{"v":[1,{"w":"}"}]},"x":3}': '{"amount":"[AMOUNT_REDACTED]","x":3}',
             '{"TransAmount":' + '[1,{"b":' * 10 + '"]}[{"' + '}]' * 10 + ',"y":[2]}': '{"TransAmount":"[AMOUNT_REDACTED]","y":[2]}',
             '{"x":[{"Amount" : [[22],{"amount":3},': '{"x":[{"Amount" : "[AMOUNT_REDACTED]"',
             '{"TransAmount":"12.5"}': '{"TransAmount":"[AMOUNT_REDACTED]"}', '{"amount": 7}': '{"amount": "[AMOUNT_REDACTED]"}'}
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    assert [r[0] for r in df.select(quality.redact_text("payload")).collect()] == list(cases.values())


def test_keys_and_addresses_are_redacted_wherever_they_begin(spark):
    cases = {"ann@example.com%bob@example.co.ke": "[EMAIL_REDACTED][EMAIL_REDACTED]", "a@b,c.d+e@example.org.": "a@b,[EMAIL_REDACTED].",
             "@example.com x@y@example.com": "@example.com x@[EMAIL_REDACTED]", "é" + "k1" * 20 + "-" + "k" * 39: "é[KEY_REDACTED]-" + "k" * 39,
             "": "", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    assert [r[0] for r in df.select(quality.redact_text("payload")).collect()] == list(cases.values())


def test_redaction_computes_its_first_rules_once(spark):
    # The amount rules name the text that the first two rules return several times.
    plan = spark.createDataFrame([("x",)], "payload string").select(quality.redact_text("payload"))._jdf.queryExecution().optimizedPlan()
    seen = spark._jvm.org.apache.spark.sql.catalyst.expressions.EquivalentExpressions(True)
    seen.addExprTree(plan.expressions().apply(0), getattr(seen, "addExprTree$default$2")())
    shared = seen.getCommonSubexpressions()
    assert any(shared.apply(i).toString().endswith("[KEY_REDACTED], 1)") for i in range(shared.size()))


def test_means_round_once_and_sums_are_exact(spark):
    # 19,999 cents over 40,000 payments are just under half a cent each.
    staged = spark.range(40_000).select(
        F.col("id").cast("string").alias("transaction_id"), F.lit("254712345678").alias("phone"), F.lit("x").alias("account_reference"),
        F.when(F.col("id") < 19_999, Decimal("0.01")).otherwise(Decimal("0.00")).cast("decimal(18,2)").alias("amount"),
        F.lit(dt.date(2024, 3, 1)).alias("payment_date"), F.lit(9).alias("payment_hour"), F.lit("low").alias("amount_category"))
    assert payments.daily_customer_payments(staged).first()["mean"] == Decimal("0.00")
    tenths = spark.createDataFrame([("880100", dt.date(2024, 3, d), Decimal("0.10")) for d in range(1, 8) for _ in range(10)],
                                   "short_code string, payment_date date, amount decimal(18,2)")
    assert forecast.moving_average_forecast(tenths).first()["forecast"] == 1


def test_a_callback_without_a_receipt_has_none(spark):
    body = {"Body": {"stkCallback": {"CheckoutRequestID": "c1", "ResultCode": 0, "CallbackMetadata": {"Item": [{"Name": "Amount", "Value": 5}]}}}}
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), json.dumps(body))], "callback_id long, received_at timestamp, body string")
    assert stk.parse_callbacks(df).first()["receipt"] is None


def test_fewer_than_three_busy_hours_leave_nulls(spark):
    at = payments.AS_OF - dt.timedelta(hours=30)
    df = spark.createDataFrame([(at, "254712345678", Decimal(5), at.hour)], "transaction_time timestamp, phone string, amount decimal(18,2), payment_hour int")
    row = payments.weekday_patterns(df).first()
    assert row.hour_rank_1 is not None and (row.hour_rank_2, row.hour_rank_3) == (None, None)


def test_old_payments_that_arrive_second_still_count(spark, sf_small):
    root = new_location(spark, "test/late")
    events = read_table(spark, sf_small, "payment_events")
    middle = F.lit("2024-04-01").cast("timestamp")
    for part in (events.where(F.col("transaction_time") >= middle), events.where(F.coalesce(F.col("transaction_time") < middle, F.lit(True)))):
        part.write.mode("append").parquet(f"{root}/landed/payment_events.parquet")
        streams.start_payment_ingest(spark, f"{root}/landed", f"{root}/staged", f"{root}/c1").awaitTermination()
        streams.start_minute_volumes(spark, f"{root}/staged", f"{root}/table", f"{root}/c2").awaitTermination()
    counted = read_latest(spark, f"{root}/table", ["window_start"], streams.MINUTE_SCHEMA).agg(F.sum("payments")).first()[0]
    staged = streams.confirmed(streams.read_staged(spark, f"{root}/staged")).where("transaction_time is not null")
    assert counted == staged.count() > 0


def test_figures_and_links_are_read_whole(spark):
    docs = spark.createDataFrame([(1, "Revenue, net of tax, was 500. For the nine months to 30 September 2024"), (2, "Q2 2023, profit 1,200")], "doc_id long, text string")
    rows = {r.doc_id: r for r in reports.extract_results(docs).collect()}
    assert rows[1].revenue == 500 and rows[1].reporting_period == "nine months to 30 September 2024"
    assert rows[2].net_profit == 1200 and rows[2].reporting_period == "Q2 2023"
    html = "".join(f'<a href="{href}">Annual results</a>' for href in ("annual.html", "/top.html", "//cdn.test/a", "https://b.test/c"))
    pages = spark.createDataFrame([(1, "https://a.test/ir/index.html?x=1", html)], "page_id long, url string, html string")
    assert {r.link for r in reports.extract_report_links(pages).collect()} == {
        "https://a.test/ir/annual.html", "https://a.test/top.html", "https://cdn.test/a", "https://b.test/c"}

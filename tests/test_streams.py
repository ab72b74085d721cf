"""Streams against their batch twins, and a restart that must neither lose nor repeat rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pesaflow.functions.columns import MONEY
from pesaflow.operators import payments as P
from pesaflow.plans import streams as jobs
from pesaflow.session import new_location
from pesaflow.sources.tables import read_table
from pesaflow.streaming import payments as S
from pesaflow.streaming.tables import batch_writer, read_appended, read_latest


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_ingest_equals_batch_first_deliveries(spark, odd_dir):
    streamed = jobs.payment_stream_ingest(spark, odd_dir)
    batch = P.ingested_payments(read_table(spark, odd_dir, "payment_events"))
    cols = list(S.STAGED_SCHEMA.fieldNames())
    assert _rows(streamed.select(*cols), ["transaction_id"]) == _rows(batch.select(*cols), ["transaction_id"])


def test_ingest_restart_appends_nothing_twice(spark, sf_small):
    root = new_location(spark, "test/ingest_restart")
    target, checkpoint = f"{root}/staged", f"{root}/_checkpoint"
    S.start_payment_ingest(spark, sf_small, target, checkpoint).awaitTermination()
    first = S.read_staged(spark, target).count()
    S.start_payment_ingest(spark, sf_small, target, checkpoint).awaitTermination()
    again = S.read_staged(spark, target)
    assert again.count() == first
    assert again.select("transaction_id").distinct().count() == first


def test_minute_volumes_equal_batch_aggregate(spark, odd_dir):
    streamed = jobs.stream_window_volumes(spark, odd_dir)
    staged = P.staged_from_events(read_table(spark, odd_dir, "payment_events"))
    batch = (staged.where(F.col("transaction_time").isNotNull())
             .groupBy(F.date_trunc("minute", "transaction_time").alias("window_start"))
             .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total"),
                  F.countDistinct("phone").alias("customers")))
    assert _rows(streamed, ["window_start"]) == _rows(batch, ["window_start"])


def test_status_register_equals_batch_fold_and_survives_replay(spark, odd_dir):
    streamed = jobs.stream_confirm_upsert(spark, odd_dir)
    batch = P.merge_status(None, P.status_messages(read_table(spark, odd_dir, "payment_events")))
    cols = list(S.STATUS_REGISTER_SCHEMA.fieldNames())
    assert _rows(streamed.select(*cols), ["transaction_id"]) == _rows(batch.select(*cols), ["transaction_id"])
    # folding the same messages again changes nothing but the update stamps of confirmations
    again = P.merge_status(batch, P.status_messages(read_table(spark, odd_dir, "payment_events")))
    keep = [c for c in cols if c not in ("updated_at", "api_response", "status")]
    assert _rows(again.select(*keep), ["transaction_id"]) == _rows(batch.select(*keep), ["transaction_id"])


def test_status_register_rules(spark):
    # made-up messages for the test
    def ev(mid, sec, tid, etype, payload):
        import datetime as dt
        return (mid, dt.datetime(2024, 3, 1, 10, 0, sec), "c2b_api", etype, tid, "0712345678", None, "880100",
                None, payload)
    rows = [ev(1, 0, "A", None, '{"BillRefNumber":"x"}'), ev(2, 5, "A", None, '{"BillRefNumber":"y"}'),
            ev(3, 1, "B", "b2c_result", '{"ResultCode":0}'), ev(4, 9, "B", "b2c_result", '{"ResultCode":1}'),
            ev(5, 2, "C", "b2c_result", '{"ResultCode":"2001"}')]
    from pesaflow.sources.tables import SCHEMAS
    df = spark.createDataFrame(rows, SCHEMAS["payment_events"])
    got = {r.transaction_id: r for r in P.merge_status(None, P.status_messages(df)).collect()}
    assert got["A"].account_reference == "x" and got["A"].api_response == '{"BillRefNumber":"y"}'
    assert got["A"].updated_at is not None and got["A"].status == "confirmed"
    assert got["B"].status == "completed" and got["B"].updated_at is None
    assert got["C"].status == "failed"


def test_published_envelopes(spark, sf_small):
    import json
    published = jobs.stream_publish(spark, sf_small)
    events = read_table(spark, sf_small, "payment_events")
    assert published.count() == events.count()
    rows = published.limit(200).collect()
    assert {r.topic for r in rows} == {"mpesa-transactions"}
    for r in rows:
        v = json.loads(r.value)
        assert set(v) >= {"event_type", "transaction_id", "phone_number", "amount", "received_at", "source"}
        assert r.key == v["phone_number"]
        if v.get("data") is not None:
            assert isinstance(v["data"], dict)


def test_alert_envelopes(spark):
    import json
    from pesaflow.streaming.publish import alert_envelopes
    # made-up alert for the test
    alerts = spark.createDataFrame([("254700000001", "T9", 0.9)], "phone string, transaction_id string, score double")
    r = alert_envelopes(alerts, severity="high").collect()[0]
    v = json.loads(r.value)
    assert r.topic == "fraud-alerts" and r.key == "254700000001"
    assert v["severity"] == "high" and v["alert_data"]["transaction_id"] == "T9"


def test_failure_routing_continues_after_a_restart(spark, sf_small, tmp_path):
    from pesaflow.streaming import failures as R
    entries = read_table(spark, sf_small, "failed_messages")
    landed, target, checkpoint = str(tmp_path / "landed"), str(tmp_path / "routed"), str(tmp_path / "checkpoint")
    halves = [F.col("entry_id") % 2 == 1, F.col("entry_id") % 2 == 0]
    for half in halves:
        entries.where(half).write.mode("append").parquet(f"{landed}/failed_messages.parquet")
        R.start_failure_routing(spark, landed, target, checkpoint).awaitTermination()
    got = R.read_routed(spark, target).select("entry_id", "route", "retry_count", "payload")
    expected = R.routed(entries).select("entry_id", "route", "retry_count", "payload")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert {r.route for r in R.read_routed(spark, target, "incident").collect()} == {"incident"}


def test_every_stream_goes_on_after_restarts_with_new_data(spark, data_root):
    """Three runs from the same checkpoints, with a third of the data landing before each, equal one run over all of it."""
    root, base = new_location(spark, "test/restarts"), f"{data_root}/sf0.01"
    started = {
        "staged": lambda at: S.start_payment_ingest(spark, f"{root}/landed", at, f"{at}-checkpoint"),
        "minutes": lambda at: S.start_minute_volumes(spark, f"{root}/staged", at, f"{at}-checkpoint"),
        "velocity": lambda at: S.start_velocity_alerts(spark, f"{root}/staged", at, f"{at}-checkpoint"),
        "alerts": lambda at: S.start_first_alerts(spark, f"{root}/staged", at, f"{at}-checkpoint"),
        "register": lambda at: S.start_status_register(spark, f"{root}/landed", at, f"{at}-checkpoint"),
        "prompts": lambda at: S.start_prompt_status(spark, f"{root}/landed", at, f"{at}-checkpoint")}
    tables = {"payment_events": "received_at", "stk_requests": "initiated_at", "stk_callbacks": "received_at"}
    cuts = [F.lit(day).cast("timestamp") for day in ("2000-01-01", "2024-03-01", "2024-05-01", "2100-01-01")]
    for low, high in zip(cuts, cuts[1:]):
        for name, time in tables.items():
            part = read_table(spark, base, name).where((F.col(time) >= low) & (F.col(time) < high))
            part.write.mode("append").parquet(f"{root}/landed/{name}.parquet")
        for name, start in started.items():
            start(f"{root}/{name}").awaitTermination()

    found = {"staged": S.read_staged(spark, f"{root}/staged"),
             "minutes": read_latest(spark, f"{root}/minutes", ["window_start"], S.MINUTE_SCHEMA),
             "velocity": read_appended(spark, f"{root}/velocity", S.VELOCITY_SCHEMA),
             "alerts": read_appended(spark, f"{root}/alerts", S.FIRST_ALERT_SCHEMA),
             "register": read_latest(spark, f"{root}/register", ["transaction_id"], S.STATUS_REGISTER_SCHEMA),
             "prompts": read_latest(spark, f"{root}/prompts", ["checkout_request_id"], S.STATUS_SCHEMA)}
    once = {"staged": jobs.payment_stream_ingest, "minutes": jobs.stream_window_volumes, "velocity": jobs.stream_velocity,
            "alerts": jobs.stream_first_alert, "register": jobs.stream_confirm_upsert, "prompts": jobs.stk_payment_status}
    for name, rows in found.items():
        assert rows.count() > 0, name
        assert Counter(rows.collect()) == Counter(once[name](spark, base).select(*rows.columns).collect()), name


def test_a_repeated_batch_is_written_once(spark):
    at = new_location(spark, "test/batches")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "key string, value int")
    write = batch_writer(at)
    write(rows, 0)
    write(rows, 0)
    assert read_appended(spark, at, rows.schema).count() == 2
    write(rows.where("key = 'a'").withColumn("value", F.lit(5)), 10)
    assert sorted(tuple(r) for r in read_latest(spark, at, ["key"], rows.schema).collect()) == [("a", 5), ("b", 2)]
    assert read_latest(spark, f"{at}/missing", ["key"], rows.schema).count() == 0


def test_first_alerts_keep_few_state_rows_for_many_customers(spark, tmp_path):
    """5000 customers with ten payments each: a state row or a call for each customer would take most of the time."""
    # made-up payments for the test; every 50th customer pays 60,000 at the 3rd, and every 70th 100,000 at the 5th
    payments = spark.range(50_000).selectExpr(
        "concat('T', id) transaction_id", "concat('2547', lpad(id % 5000, 8, '0')) phone",
        "cast(case when id % 5000 % 50 = 0 and id div 5000 = 2 then 60000 when id % 5000 % 70 = 0 and id div 5000 = 4 then 100000 else 10 end as decimal(18,2)) amount",
        "timestamp_seconds(1700000000 + id) transaction_time", "timestamp_seconds(1700000000 + id) received_at", "'1' short_code",
        f"'{P.DEFAULT_EVENT_TYPE}' event_type", "'x' account_reference")
    payments.write.parquet(str(tmp_path / "staged"))
    query = S.start_first_alerts(spark, str(tmp_path / "staged"), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= S.CUSTOMER_GROUPS
    found = {int(r.phone[4:]): (r.payments, r.score) for r in read_appended(spark, str(tmp_path / "alerts"), S.FIRST_ALERT_SCHEMA).collect()}
    assert found == {**{c: (10, 0.9) for c in range(0, 5000, 50)}, **{c: (5, 0.7) for c in range(0, 5000, 70)}}

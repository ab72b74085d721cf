"""Raw payment hygiene: phone cleaning, log-safe payloads, encryption, validation with a
dead-letter table, data-quality rules, freshness and delivery checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.functions.columns import hmac_sha256_hex, is_valid_phone, normalize_phone, scalars
from pesaflow.operators.payments import AS_OF, STAGED_PAYMENTS_SQL, parse_payloads, resolved_event_type, ts_lit


def strip_ws(c: str | F.Column) -> F.Column:
    """Text without leading and trailing white space of any kind."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_phones(events: DataFrame) -> DataFrame:
    phone = normalize_phone("phone_number")
    return events.select("message_id", F.col("phone_number").alias("phone_raw"), phone.alias("phone"),
                         is_valid_phone(phone).alias("is_valid"))


# Log redaction rules, applied in this order, each to the previous result.
PHONE_RUN = r"(?<![0-9])[0-9]{10,12}(?![0-9])"
# Keys and addresses are looked for where a run of their characters begins, not again at each character in it.
LONG_KEY = r"(?<![A-Za-z0-9])[A-Za-z0-9]{40,}"
QUOTED = r'"(?:[^"\\]|\\.)*"'
AMOUNT_NAME = r'"[^"]*(?i:amount)[^"]*"'
AMOUNT_MEMBER = rf'({AMOUNT_NAME}\s*:\s*)({QUOTED}|[^,}}\]\s]+)'
AMOUNT_IN_BRACKETS = rf'{AMOUNT_NAME}\s*:\s*[\[{{]'
# A text in pieces: an amount member up to its opening bracket, a quoted text, a bracket, or what lies between them.
PIECES = rf'{AMOUNT_IN_BRACKETS}|{QUOTED}|[\[\]{{}}]|[^"\[\]{{}}]+|"'
# After one address (\G) the next may begin within the same run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"


def hide_bracketed_amounts(text: F.Column) -> F.Column:
    """Replace lists and objects that are the value of an amount member, whatever lies in them.

    Goes through the text's pieces and counts how deep the value's brackets are still open; one
    that a cut-off text never closes is hidden to the end. Few texts have such members, and only
    they are taken apart.
    """
    def step(state: F.Column, piece: F.Column) -> F.Column:
        depth, opens, closes = state["depth"], F.right(piece, F.lit(1)).isin("[", "{"), piece.isin("]", "}")
        starts = (depth == 0) & piece.rlike(f"^{AMOUNT_IN_BRACKETS}$")
        shown = F.when(starts, F.concat(F.substring(piece, 1, F.length(piece) - 1), F.lit('"[AMOUNT_REDACTED]"'))).when(depth == 0, piece).otherwise("")
        inside = F.when(starts, 1).when(depth == 0, 0).when(opens, depth + 1).when(closes, depth - 1).otherwise(depth)
        return F.struct(F.concat(state["text"], shown).alias("text"), inside.alias("depth"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"))
    whole = F.aggregate(F.regexp_extract_all(text, F.lit(f"({PIECES})"), F.lit(1)), start, step, lambda state: state["text"])
    # With coalesce Spark computes ``text`` once for the check and the result; with otherwise, twice.
    return F.coalesce(F.when(text.rlike(AMOUNT_IN_BRACKETS), whole), text)


def redact_text(c: str | F.Column) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(col, PHONE_RUN, "[PHONE_REDACTED]")
    s = F.regexp_replace(s, LONG_KEY, "[KEY_REDACTED]")
    s = F.regexp_replace(hide_bracketed_amounts(s), AMOUNT_MEMBER, '$1"[AMOUNT_REDACTED]"')
    return F.when(s.contains("@"), F.regexp_replace(s, EMAIL, "[EMAIL_REDACTED]")).otherwise(s)


def redact_payloads(events: DataFrame) -> DataFrame:
    return events.select("message_id", redact_text("payload").alias("redacted"))


def protect_columns(events: DataFrame, key: str) -> DataFrame:
    """AES-GCM encrypt the phone number (base64 text) under ``key`` with Spark's
    ``aes_encrypt``. A key of the wrong length fails the job instead of passing
    plaintext through; ``reveal_phones`` reverses the encryption."""
    if len(key.encode("utf-8")) not in (16, 24, 32):
        raise ValueError("encryption key must be 16, 24 or 32 bytes")
    enc = F.base64(F.aes_encrypt(F.col("phone_number"), F.lit(key), F.lit("GCM")))
    return events.select("message_id", enc.alias("phone_encrypted"))


def reveal_phones(protected: DataFrame, key: str) -> DataFrame:
    dec = F.aes_decrypt(F.unbase64(F.col("phone_encrypted")), F.lit(key), F.lit("GCM")).cast("string")
    return protected.select("message_id", dec.alias("phone_number"))


REQUIRED_FIELDS = ("TransactionType", "TransID", "TransTime", "TransAmount", "BusinessShortCode",
                   "InvoiceNumber", "MSISDN")


def validate_messages(events: DataFrame) -> DataFrame:
    """Every non-b2c-result message with ``failure_reason`` (null when accepted):
    invalid_format, validation_error or duplicate_transaction, first failing check wins."""
    parsed = parse_payloads(events)
    considered = parsed.where(resolved_event_type(parsed) != "b2c_result")
    def p(field: str) -> F.Column:
        return F.col(f"p.{field}")

    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | p(f).isNull()
    missing = missing | (p("BillRefNumber").isNull() & p("AccountReference").isNull())
    amount = F.expr("try_cast(p.TransAmount as double)")
    bad = (missing | ~is_valid_phone(normalize_phone(p("MSISDN")))
           | ~F.coalesce(amount.between(1, 1_000_000), F.lit(False))
           | ~F.coalesce(p("TransTime").rlike(r"^[0-9]{14}\z"), F.lit(False)))
    checked = considered.withColumn(
        "_reason", F.when(~F.col("payload_ok"), "invalid_format").when(bad, "validation_error"))
    # rejected rows carry no id to rank; keying them by their own message keeps them
    # from piling into one null-key partition
    passed = checked.withColumn("_tid", F.when(F.col("_reason").isNull(), p("TransID")))
    first = (Window.partitionBy("_tid", F.when(F.col("_tid").isNull(), F.col("message_id")))
             .orderBy("received_at", "message_id"))
    ranked = passed.withColumn("_rn", F.when(F.col("_tid").isNotNull(), F.row_number().over(first)))
    return ranked.select(
        "message_id", "received_at", "transaction_id", "phone_number", "amount", "short_code",
        "transaction_time", "payload",
        F.col("p.TransID").alias("trans_id"),
        F.coalesce(F.col("_reason"), F.when(F.col("_rn") > 1, "duplicate_transaction")).alias("failure_reason"))


def dead_letters(validated: DataFrame) -> DataFrame:
    return (validated.where(F.col("failure_reason").isNotNull())
            .select("message_id", "received_at", "trans_id", "failure_reason"))


def accepted_messages(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("failure_reason").isNull()).drop("failure_reason")


def dead_letter_stats(validated: DataFrame) -> DataFrame:
    """Rejects per reason, and a total row (reason null) with the error rate over all
    considered messages, from one grouping-sets aggregation."""
    flagged = validated.select(F.col("failure_reason").alias("reason"),
                               F.col("failure_reason").isNotNull().alias("_err"))
    agg = flagged.groupingSets([["reason"], []], "reason").agg(
        F.count_if("_err").alias("errors"), F.count(F.lit(1)).alias("_all"), F.grouping_id().alias("_g"))
    return (agg.where((F.col("_g") == 1) | F.col("reason").isNotNull())
            .select(F.when(F.col("_g") == 0, F.col("reason")).alias("reason"), "errors",
                    F.when(F.col("_g") == 1, F.col("errors") / F.col("_all") * 100.0).alias("error_pct")))


ACCEPTED_EVENT_TYPES = ("c2b_confirmation", "c2b_validation", "b2c_result", "stk_callback", "transaction_status")


def check_constraints(events: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Violation counts of each data-quality rule, all from one pass over the table."""
    a, tid = F.col("amount"), F.col("transaction_id")
    phone = normalize_phone("phone_number")
    counts = events.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}")
          for c in ("transaction_id", "phone_number", "amount", "transaction_time")],
        F.count(tid).alias("_ids"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*ACCEPTED_EVENT_TYPES)).alias("et"),
        F.count_if(a.isNotNull() & ~a.between(1, 1_000_000)).alias("rng"),
        F.count_if(a < 0).alias("neg"),
        F.count_if(phone.isNotNull() & ~(phone.startswith("2547") | phone.startswith("2541"))).alias("pfx"),
        F.count_if(F.col("transaction_time") > ts_lit(as_of)).alias("fut"))
    distinct_ids = scalars(events.where(tid.isNotNull()).select("transaction_id").distinct().agg(
        F.count(F.lit(1)).alias("n")))["n"]
    both = counts.withColumn("_distinct", distinct_ids)
    rules = [("not_null", "transaction_id", "nn_transaction_id"), ("not_null", "phone_number", "nn_phone_number"),
             ("not_null", "amount", "nn_amount"), ("not_null", "transaction_time", "nn_transaction_time"),
             ("unique_transaction_id", "transaction_id", "_ids - _distinct"),
             ("accepted_event_type", "event_type", "et"), ("amount_range", "amount", "rng"),
             ("negative_amount", "amount", "neg"), ("bad_phone_prefix", "phone_number", "pfx"),
             ("future_date", "transaction_time", "fut"),
             ("empty_table", None, "case when _rows = 0 then 1 else 0 end")]
    parts = ", ".join(f"'{r}', {('cast(null as string)' if c is None else repr(c))}, cast({e} as bigint)"
                      for r, c, e in rules)
    return both.selectExpr(f"stack({len(rules)}, {parts}) as (rule, column_name, violations)")


FRESHNESS_SOURCES = (("payment_events", "received_at"), ("stk_callbacks", "received_at"),
                     ("wallet_transfers", "ingested_at"), ("bank_ledger", "booked_at"))


def freshness(tables: dict[str, DataFrame], as_of: dt.datetime = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc),
              warn_hours: int = 12, error_hours: int = 24) -> DataFrame:
    """Newest arrival per table and its age at ``as_of`` with ok / warn / error."""
    parts = [tables[name].agg(F.max(c).alias("newest")).select(F.lit(name).alias("table_name"), "newest")
             for name, c in FRESHNESS_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(ts_lit(as_of)) - F.unix_micros("newest")) / 1e6
    return out.select("table_name", "newest", age.alias("age_seconds")).withColumn(
        "status", F.when(F.col("newest").isNull() | (F.col("age_seconds") > error_hours * 3600), "error")
        .when(F.col("age_seconds") > warn_hours * 3600, "warn").otherwise("ok"))


def duplicate_ids(events: DataFrame, k: int = 50) -> DataFrame:
    per = (events.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
           .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_arrival"),
                F.max("received_at").alias("last_arrival"))
           .where(F.col("deliveries") > 1))
    return per.orderBy(F.col("deliveries").desc(), F.col("transaction_id")).limit(k)


def completeness(events: DataFrame, as_of: dt.datetime = AS_OF, days: int = 14) -> DataFrame:
    t = F.col("received_at")
    end = ts_lit(as_of)
    win = events.where((t >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (t < end))

    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (strip_ws(c) == "")

    return win.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(blank("transaction_id")).alias("missing_id"),
        F.count_if(blank("phone_number")).alias("missing_phone"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"))


def volume_deviation(staged: DataFrame, pct: float = 20.0) -> DataFrame:
    daily = (staged.where(F.col("payment_date").isNotNull()).groupBy(F.col("payment_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("actual")))
    week_before = daily.select(F.date_add("day", 7).alias("day"), F.col("actual").alias("expected"))
    e = F.coalesce(F.col("expected"), F.lit(0)).cast("bigint")
    dev = F.when(e == 0, F.lit(0.0)).otherwise(F.abs(F.col("actual") - e) / e * 100.0)
    return (daily.join(week_before, "day", "left")
            .select("day", "actual", e.alias("expected"), dev.alias("deviation_pct"))
            .withColumn("alert", F.col("deviation_pct") > pct))


def raw_vs_staged_hourly(events: DataFrame, ingested: DataFrame) -> DataFrame:
    raw = events.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(F.count(F.lit(1)).alias("raw_count"))
    st = (ingested.where(F.col("transaction_time").isNotNull())
          .groupBy(F.date_trunc("hour", "transaction_time").alias("hour"))
          .agg(F.count(F.lit(1)).alias("staged_count")))
    j = raw.join(st, "hour", "full")
    r, s = F.coalesce("raw_count", F.lit(0)), F.coalesce("staged_count", F.lit(0))
    return j.select("hour", r.alias("raw_count"), s.alias("staged_count"), (r - s).alias("gap"))


CALLBACK_KEY = "cb-key-5d21e8"


def callback_signature_audit(callbacks: DataFrame, key: str = CALLBACK_KEY) -> DataFrame:
    sig = F.lower(strip_ws("signature"))
    expected = hmac_sha256_hex("body", key)
    verdict = (F.when(F.col("signature").isNull() | (sig == ""), "missing")
               .when(sig == expected, "valid").otherwise("invalid"))
    return callbacks.select("callback_id", "received_at", verdict.alias("verdict"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
NORMALIZE_PHONES_SQL = """
WITH n AS (SELECT message_id, phone_number AS phone_raw,
  regexp_replace(regexp_replace(regexp_replace(phone_number, '[ -]', '', 'g'), '^[+]', ''), '^0', '254') AS phone
  FROM payment_events)
SELECT message_id, phone_raw, phone, coalesce(regexp_full_match(phone, '254[0-9]{9}'), false) AS is_valid FROM n
"""

DUPLICATE_IDS_SQL = """
SELECT transaction_id, count(*) AS deliveries, min(received_at) AS first_arrival, max(received_at) AS last_arrival
FROM payment_events WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
ORDER BY deliveries DESC, transaction_id LIMIT 50
"""


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
CHECK_CONSTRAINTS_SQL = """
WITH e AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(phone_number, '[ -]', '', 'g'), '^[+]', ''),
                                    '^0', '254') AS phone FROM payment_events)
SELECT 'not_null' AS rule, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM e
UNION ALL SELECT 'not_null', 'phone_number', count(*) FILTER (WHERE phone_number IS NULL) FROM e
UNION ALL SELECT 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM e
UNION ALL SELECT 'not_null', 'transaction_time', count(*) FILTER (WHERE transaction_time IS NULL) FROM e
UNION ALL SELECT 'unique_transaction_id', 'transaction_id', count(transaction_id) - count(DISTINCT transaction_id) FROM e
UNION ALL SELECT 'accepted_event_type', 'event_type', count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN
  ('c2b_confirmation', 'c2b_validation', 'b2c_result', 'stk_callback', 'transaction_status')) FROM e
UNION ALL SELECT 'amount_range', 'amount', count(*) FILTER (WHERE amount < 1 OR amount > 1000000) FROM e
UNION ALL SELECT 'negative_amount', 'amount', count(*) FILTER (WHERE amount < 0) FROM e
UNION ALL SELECT 'bad_phone_prefix', 'phone_number', count(*) FILTER (WHERE phone IS NOT NULL
  AND NOT (phone LIKE '2547%' OR phone LIKE '2541%')) FROM e
UNION ALL SELECT 'future_date', 'transaction_time', count(*) FILTER (WHERE transaction_time > TIMESTAMPTZ '2024-07-01 00:00:00+00') FROM e
UNION ALL SELECT 'empty_table', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM e
"""

COMPLETENESS_SQL = r"""
SELECT CAST(received_at AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE transaction_id IS NULL OR regexp_replace(transaction_id, '^\s+|\s+$', '', 'g') = '')
    AS missing_id,
  count(*) FILTER (WHERE phone_number IS NULL OR regexp_replace(phone_number, '^\s+|\s+$', '', 'g') = '')
    AS missing_phone,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE amount < 0) AS negative_amount
FROM payment_events
WHERE received_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 14 DAY
  AND received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY 1
"""

VOLUME_DEVIATION_SQL = STAGED_PAYMENTS_SQL + """
, d AS (SELECT payment_date AS day, count(*) AS actual FROM staged WHERE payment_date IS NOT NULL GROUP BY 1)
SELECT d.day, d.actual, coalesce(p.actual, 0) AS expected,
  CASE WHEN coalesce(p.actual, 0) = 0 THEN 0.0
       ELSE abs(d.actual - p.actual) / CAST(p.actual AS DOUBLE) * 100 END AS deviation_pct,
  CASE WHEN coalesce(p.actual, 0) = 0 THEN false
       ELSE abs(d.actual - p.actual) / CAST(p.actual AS DOUBLE) * 100 > 20 END AS alert
FROM d LEFT JOIN d p ON p.day = d.day - INTERVAL 7 DAY
"""

FRESHNESS_SQL = """
WITH n AS (
  SELECT 'payment_events' AS table_name, max(received_at) AS newest FROM payment_events
  UNION ALL SELECT 'stk_callbacks', max(received_at) FROM stk_callbacks
  UNION ALL SELECT 'wallet_transfers', max(ingested_at) FROM wallet_transfers
  UNION ALL SELECT 'bank_ledger', max(booked_at) FROM bank_ledger)
SELECT table_name, newest,
  epoch(TIMESTAMPTZ '2024-07-05 00:00:00+00') - epoch(newest) AS age_seconds,
  CASE WHEN newest IS NULL OR epoch(TIMESTAMPTZ '2024-07-05 00:00:00+00') - epoch(newest) > 86400 THEN 'error'
       WHEN epoch(TIMESTAMPTZ '2024-07-05 00:00:00+00') - epoch(newest) > 43200 THEN 'warn' ELSE 'ok' END AS status
FROM n
"""

RAW_VS_STAGED_HOURLY_SQL = STAGED_PAYMENTS_SQL + """
, raw AS (SELECT date_trunc('hour', received_at) AS hour, count(*) AS raw_count FROM payment_events GROUP BY 1),
st AS (SELECT date_trunc('hour', transaction_time) AS hour, count(*) AS staged_count FROM firsts
       WHERE transaction_time IS NOT NULL GROUP BY 1)
SELECT coalesce(raw.hour, st.hour) AS hour, coalesce(raw_count, 0) AS raw_count, coalesce(staged_count, 0) AS staged_count,
  coalesce(raw_count, 0) - coalesce(staged_count, 0) AS gap
FROM raw FULL JOIN st ON raw.hour = st.hour
"""

INCREMENTAL_PAYMENT_APPEND_SQL = """
WITH target AS (SELECT * FROM payment_events WHERE received_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
mark AS (SELECT max(received_at) AS m FROM target)
SELECT * FROM target
UNION ALL
SELECT e.* FROM payment_events e, mark WHERE m IS NULL OR e.received_at > m
"""

_VALIDATED_SQL = """
WITH e AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS js0 FROM payment_events),
f AS (SELECT *, CASE WHEN json_type(js0) = 'OBJECT' THEN js0 END AS js FROM e),
c AS (SELECT * FROM f
      WHERE coalesce(event_type, json_extract_string(js, '$.event_type'), 'c2b_confirmation') <> 'b2c_result'),
chk AS (
  SELECT message_id, received_at, json_extract_string(js, '$.TransID') AS trans_id,
    CASE WHEN js IS NULL THEN 'invalid_format'
         WHEN json_extract_string(js, '$.TransactionType') IS NULL OR json_extract_string(js, '$.TransID') IS NULL
           OR json_extract_string(js, '$.TransTime') IS NULL OR json_extract_string(js, '$.TransAmount') IS NULL
           OR json_extract_string(js, '$.BusinessShortCode') IS NULL OR json_extract_string(js, '$.InvoiceNumber') IS NULL
           OR json_extract_string(js, '$.MSISDN') IS NULL
           OR (json_extract_string(js, '$.BillRefNumber') IS NULL AND json_extract_string(js, '$.AccountReference') IS NULL)
           OR NOT coalesce(regexp_full_match(regexp_replace(regexp_replace(regexp_replace(
                json_extract_string(js, '$.MSISDN'), '[ -]', '', 'g'), '^[+]', ''), '^0', '254'), '254[0-9]{9}'), false)
           OR NOT coalesce(TRY_CAST(json_extract_string(js, '$.TransAmount') AS DOUBLE) BETWEEN 1 AND 1000000, false)
           OR NOT coalesce(regexp_full_match(json_extract_string(js, '$.TransTime'), '[0-9]{14}'), false)
           THEN 'validation_error' END AS reason
  FROM c),
v AS (
  SELECT message_id, received_at, trans_id,
    coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY CASE WHEN reason IS NULL THEN trans_id END,
                                                    CASE WHEN reason IS NULL THEN NULL ELSE message_id END
                                                  ORDER BY received_at, message_id) > 1
                          THEN 'duplicate_transaction' END) AS failure_reason
  FROM chk)
"""

PAYMENT_DEAD_LETTERS_SQL = _VALIDATED_SQL + """
SELECT message_id, received_at, trans_id, failure_reason FROM v WHERE failure_reason IS NOT NULL
"""

DEAD_LETTER_STATS_SQL = _VALIDATED_SQL + """
SELECT failure_reason AS reason, count(*) AS errors, CAST(NULL AS DOUBLE) AS error_pct
FROM v WHERE failure_reason IS NOT NULL GROUP BY failure_reason
UNION ALL
SELECT NULL, count(failure_reason), count(failure_reason) * 100.0 / count(*) FROM v
"""

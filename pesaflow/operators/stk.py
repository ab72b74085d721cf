"""Payment prompts (``stk_requests``) and their callbacks (``stk_callbacks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ITEM = T.StructType([T.StructField("Name", T.StringType()), T.StructField("Value", T.StringType())])
CALLBACK_SCHEMA = T.StructType([T.StructField("Body", T.StructType([T.StructField("stkCallback", T.StructType([
    T.StructField("MerchantRequestID", T.StringType()),
    T.StructField("CheckoutRequestID", T.StringType()),
    T.StructField("ResultCode", T.StringType()),
    T.StructField("ResultDesc", T.StringType()),
    T.StructField("CallbackMetadata", T.StructType([T.StructField("Item", T.ArrayType(_ITEM))])),
]))]))])

STATUS_BY_CODE = {0: "completed", 1: "cancelled", 10: "expired"}


def parse_callbacks(callbacks: DataFrame) -> DataFrame:
    """Readable callbacks: checkout id, result code and receipt number (JSON that does
    not parse, or names no checkout id, is dropped)."""
    cb = F.from_json("body", CALLBACK_SCHEMA)["Body"]["stkCallback"]
    items = cb["CallbackMetadata"]["Item"]
    receipt = F.get(F.filter(items, lambda i: i["Name"] == "MpesaReceiptNumber"), F.lit(0))["Value"]
    return (callbacks.select("callback_id", "received_at", cb["CheckoutRequestID"].alias("checkout_request_id"),
                             cb["ResultCode"].try_cast("double").cast("int").alias("result_code"),
                             receipt.alias("receipt"))
            .where(F.col("checkout_request_id").isNotNull()))


def status_of(code: F.Column) -> F.Column:
    out = F.lit("failed")
    for c, s in reversed(list(STATUS_BY_CODE.items())):
        out = F.when(code == c, s).otherwise(out)
    return out


def prompt_status(requests: DataFrame, callbacks: DataFrame) -> DataFrame:
    """One row per checkout id seen in a request or a parsed callback; the latest callback wins.

    Both are aggregated as one table, so this also runs on streams, with one row of state per
    checkout id.
    """
    asked = requests.select("checkout_request_id", F.struct("initiated_at", "phone", "amount", "account_reference").alias("request"))
    answered = callbacks.select("checkout_request_id", F.struct("received_at", "callback_id", "result_code", "receipt").alias("callback"))
    last, code = F.col("last"), F.col("last.result_code")
    status = F.when(last.isNull(), "initiated").otherwise(status_of(code))
    return (asked.unionByName(answered, allowMissingColumns=True).groupBy("checkout_request_id")
            .agg(F.min("request").alias("request"), F.max("callback").alias("last"), F.count("callback").alias("callback_count"))
            .select("checkout_request_id", "request.phone", "request.amount", "request.account_reference", "request.initiated_at",
                    status.alias("status"), code.alias("result_code"), "callback_count", F.col("last.received_at").alias("last_callback_at"),
                    F.when(status == "completed", F.col("last.receipt")).alias("receipt")))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
STK_PAYMENT_STATUS_SQL = """
WITH cb AS (
  SELECT callback_id, received_at,
    json_extract_string(js, '$.Body.stkCallback.CheckoutRequestID') AS checkout_request_id,
    CAST(TRY_CAST(json_extract_string(js, '$.Body.stkCallback.ResultCode') AS DOUBLE) AS INTEGER) AS result_code,
    json_extract_string(list_filter(CAST(json_extract(js, '$.Body.stkCallback.CallbackMetadata.Item') AS JSON[]),
                                    lambda x: json_extract_string(x, '$.Name') = 'MpesaReceiptNumber')[1], '$.Value')
      AS receipt
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM stk_callbacks)),
ok AS (SELECT * FROM cb WHERE checkout_request_id IS NOT NULL),
per AS (SELECT checkout_request_id, count(*) AS callback_count,
          arg_max(struct_pack(received_at := received_at, result_code := result_code, receipt := receipt),
                  struct_pack(r := received_at, i := callback_id)) AS l
        FROM ok GROUP BY checkout_request_id),
j AS (SELECT coalesce(r.checkout_request_id, per.checkout_request_id) AS checkout_request_id, r.phone, r.amount,
        r.account_reference, r.initiated_at, per.callback_count, per.l
      FROM stk_requests r FULL JOIN per ON r.checkout_request_id = per.checkout_request_id)
SELECT checkout_request_id, phone, amount, account_reference, initiated_at,
  CASE WHEN l IS NULL THEN 'initiated' WHEN l.result_code = 0 THEN 'completed' WHEN l.result_code = 1 THEN 'cancelled'
       WHEN l.result_code = 10 THEN 'expired' ELSE 'failed' END AS status,
  l.result_code AS result_code, coalesce(callback_count, 0) AS callback_count, l.received_at AS last_callback_at,
  CASE WHEN l.result_code = 0 THEN l.receipt END AS receipt
FROM j
"""

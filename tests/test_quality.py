"""Quality jobs checked by brute force in plain Python over the small and odd table sets."""

from __future__ import annotations

import hashlib
import hmac
import json
import re

import pytest

from pesaflow.plans import quality as jobs
from pesaflow.sources.tables import read_table

KEY = "cb-key-5d21e8"


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_signature_verdicts_match_hmac(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {r.callback_id: r.verdict for r in jobs.callback_signature_audit(spark, folder).collect()}
    for r in read_table(spark, folder, "stk_callbacks").collect():
        sig = (r.signature or "").strip().lower()
        if not sig:
            want = "missing"
        else:
            mac = hmac.new(KEY.encode(), r.body.encode("utf-8"), hashlib.sha256).hexdigest()
            want = "valid" if sig == mac else "invalid"
        assert got[r.callback_id] == want, r.callback_id


def _phone_ok(msisdn) -> bool:
    if msisdn is None:
        return False
    p = re.sub(r"^0", "254", re.sub(r"^\+", "", re.sub(r"[ -]", "", str(msisdn))))
    return re.fullmatch(r"254[0-9]{9}", p) is not None


def _amount_ok(v) -> bool:
    try:
        x = float(str(v))
    except ValueError:
        return False
    return 1 <= x <= 1_000_000


def _text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


REQUIRED = ("TransactionType", "TransID", "TransTime", "TransAmount", "BusinessShortCode", "InvoiceNumber", "MSISDN")


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_dead_letters_match_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = sorted(read_table(spark, folder, "payment_events").collect(), key=lambda r: (r.received_at, r.message_id))
    want, passed_ids = {}, set()
    for r in rows:
        try:
            doc = json.loads(r.payload)
        except ValueError:
            doc = None
        obj = doc if isinstance(doc, dict) else None
        etype = r.event_type or (_text(obj.get("event_type")) if obj else None) or "c2b_confirmation"
        if etype == "b2c_result":
            continue
        if obj is None:
            want[r.message_id] = "invalid_format"
            continue
        bad = (any(obj.get(f) is None for f in REQUIRED)
               or (obj.get("BillRefNumber") is None and obj.get("AccountReference") is None)
               or not _phone_ok(_text(obj.get("MSISDN")))
               or not _amount_ok(_text(obj.get("TransAmount")))
               or re.fullmatch(r"[0-9]{14}", _text(obj.get("TransTime")) or "") is None)
        if bad:
            want[r.message_id] = "validation_error"
            continue
        tid = _text(obj.get("TransID"))
        if tid in passed_ids:
            want[r.message_id] = "duplicate_transaction"
        passed_ids.add(tid)
    got = {r.message_id: r.failure_reason for r in jobs.payment_dead_letters(spark, folder).collect()}
    assert got == want


def test_redaction_examples_and_idempotence(spark, sf_small):
    # made-up payload text for the test, not real customer data
    text = '{"MSISDN":"254712345678","TransAmount":1500.00,"Note":"mail a.b@example.co.ke","Key":"' + "a1" * 25 + '"}'
    df = spark.createDataFrame([(1, text)], "message_id bigint, payload string")
    from pesaflow.operators.quality import redact_payloads
    once = redact_payloads(df).collect()[0].redacted
    assert "[PHONE_REDACTED]" in once and "[KEY_REDACTED]" in once and "[EMAIL_REDACTED]" in once
    assert '"TransAmount":"[AMOUNT_REDACTED]"' in once
    twice = redact_payloads(df.selectExpr("message_id", f"'{once}' as payload")).collect()[0].redacted
    assert twice == once
    real = jobs.redact_payloads(spark, sf_small)
    again = redact_payloads(real.withColumnRenamed("redacted", "payload"))
    diff = real.join(again.withColumnRenamed("redacted", "again"), "message_id").where("redacted <> again").count()
    assert diff == 0

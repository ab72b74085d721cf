"""JSON feeds on responses written for the test (made-up records)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pesaflow.session import new_location
from pesaflow.sources.feeds import flatten_agent_feed, flatten_bank_accounts, load_bank_feed


def test_bank_feed(spark):
    body = ('{"status":"ok","data":[{"transactionId":"t1","amount":12345678901234.56,"currency":"KES","description":"a \\"b\\"\\nü ",'
            '"transactionDate":"2024-03-01T13:00:00.000001+03:00","status":"booked"},'
            '{"transactionId":2,"amount":"3","currency":"KES","description":"","transactionDate":"2024-03-01T11:00:00Z",'
            '"status":"booked","category":"fees"},{"transactionId":"t3","amount":1,"currency":"KES","description":null},'
            '{"transactionId":"t4","amount":"much","currency":"KES"}]}')
    df = spark.createDataFrame([(body,), ("not json",), (None,), ('{"data":[]}',), ('{"data":7}',)], "body string")
    valid, invalid = load_bank_feed(df, new_location(spark, "test/bank_feed"))
    rows = {r.transaction_id: r for r in valid.collect()}
    assert set(rows) == {"t1", "2"}
    assert rows["t1"].category is None and rows["2"].category == "fees"
    assert rows["t1"].description == 'a "b"\nü ' and rows["2"].description == "" and rows["2"].amount == 3
    assert rows["t1"].transaction_date == dt.datetime(2024, 3, 1, 10, 0, 0, 1) and rows["t1"].amount == Decimal("12345678901234.56")
    assert sorted((r.missing, '"t3"' in r.record) for r in invalid.collect()) == [("amount", False), ("description", True)]
    acc = spark.createDataFrame([('{"data":[{"accountId":"a","accountNumber":"1","accountType":"current",'
                                  '"balance":5,"currency":"KES"},{"accountId":"b"}]}',)], "body string")
    assert [r.account_id for r in flatten_bank_accounts(acc).collect()] == ["a"]


def test_agent_feed_fallbacks(spark):
    rows = [('{"agents":[],"data":[{"id":7,"name":"Shop","lat":"-1.3","lng":36.8,"agent_type":"Dealer"},'
             '{"agent_id":"8","latitude":null}],"page":2}', "047"),
            ('{"results":[{"agent_id":"9","agent_name":"","name":" Ü ","county":"Kisumu","lat":999,"float_balance":0.1}]}', "042")]
    df = spark.createDataFrame(rows, "body string, county_code string")
    got = {r.agent_id: r for r in flatten_agent_feed(df, county_col="county_code").collect()}
    assert set(got) == {"7", "8", "9"}
    assert got["7"].agent_name == "Shop" and got["7"].latitude == -1.3 and got["7"].longitude == 36.8
    assert got["7"].agent_type == "dealer" and got["7"].county == "047"
    assert got["8"].latitude == 0.0 and got["8"].agent_type == "outlet" and got["8"].agent_name == ""
    assert got["9"].county == "Kisumu" and got["9"].agent_name == " Ü " and got["9"].latitude == 999 and got["9"].float_balance == Decimal("0.10")

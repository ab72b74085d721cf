"""The request-limit audit against counting window by window (made-up calls for the test)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pesaflow.operators.requests import rate_limit_audit
from pesaflow.sources.tables import SCHEMAS

START = dt.datetime(2024, 1, 1, 23, 50)


def by_hand(calls, limit):
    per = {}
    for _, at, route, forwarded, remote in calls:
        per.setdefault(((forwarded or remote or "unknown").split(",")[0].strip(), route), []).append(at)
    found = set()
    for (client, route), times in per.items():
        opened, n = None, 0
        for at in [*sorted(times), dt.datetime.max]:
            if opened is None or at - opened >= dt.timedelta(minutes=1):
                if n > limit:
                    found.add((client, route, opened, n, n - limit))
                opened, n = at, 0
            n += 1
    return found


@pytest.mark.parametrize("piece_minutes", [1, 3, 1440])
def test_windows_follow_requests(spark, piece_minutes):
    rnd = random.Random(piece_minutes)
    calls = []
    # One client never pauses for a minute, one calls in bursts and one rarely.
    for client, gaps in (("10.0.0.1, 10.9.9.9", [0, 1, 4, 9, 31]), (" 10.0.0.2", [0, 1, 2, 75, 300]),
                         (None, [60, 61, 120])):
        at = START
        for _ in range(400):
            at += dt.timedelta(seconds=rnd.choice(gaps), microseconds=rnd.choice([0, 0, 1]))
            calls.append((len(calls), at, rnd.choice(["a", "b"]) if client is None else "a", client, "10.0.0.2"))
    calls += [(len(calls) + i, START, "b", "", None) for i in range(9)]
    df = spark.createDataFrame(calls, SCHEMAS["request_log"])
    expected = by_hand(calls, 7)
    assert len(expected) > 20 and ("unknown", "b", START, 9, 2) in expected
    got = rate_limit_audit(df, limit=7, piece_minutes=piece_minutes)
    assert {(r.client, r.route, r.window_start, r.requests, r.limited) for r in got.collect()} == expected


def test_no_calls(spark):
    df = spark.createDataFrame([], SCHEMAS["request_log"])
    assert rate_limit_audit(df).count() == 0

"""Calls of the payment webhooks: clients that exceed the request limit of a route."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
RUN = ["client", "route", "run"]
NOTHING_OPEN = -(1 << 63)


def client_address(forwarded: str = "forwarded_for", remote: str = "remote_addr") -> F.Column:
    """The first address that a call was forwarded for, else the sender's, else 'unknown'."""
    chain = F.coalesce(F.when(F.col(forwarded) != "", F.col(forwarded)),
                       F.when(F.col(remote) != "", F.col(remote)), F.lit("unknown"))
    return F.regexp_replace(F.split_part(chain, F.lit(","), F.lit(1)), r"^\s+|\s+$", "")


def _next_start(t: np.ndarray, width: int) -> np.ndarray:
    """For a window opened by each request, the position of the request that opens the next."""
    return np.searchsorted(t, t + width, side="left")


def _ways_through(pdf: pd.DataFrame, width: int) -> pd.DataFrame:
    """How a piece of a run passes on its windows: for a previous window that ends at or before
    ``until``, the piece's own last window ends at ``ends``."""
    t = np.sort(pdf["t"].to_numpy())
    last = _next_start(t, width)
    last = np.where(last == len(t), np.arange(len(t)), last)
    while (last[last] != last).any():
        last = last[last]
    first = min(int(np.searchsorted(t, pdf["begin"].iloc[0] + width)), len(t) - 1)
    ends = t[last[:first + 1]] + width
    turn = np.flatnonzero(np.append(ends[1:] != ends[:-1], True))
    return pd.DataFrame({"client": pdf["client"].iloc[0], "route": pdf["route"].iloc[0], "run": pdf["run"].iloc[0],
                         "piece": pdf["piece"].iloc[0], "until": t[turn], "ends": ends[turn]})


def _follow(pdf: pd.DataFrame) -> pd.DataFrame:
    """When the window open at the start of each piece of a run ends."""
    pieces, opened, end = [], [], NOTHING_OPEN
    for piece, ways in pdf.sort_values(["piece", "until"]).groupby("piece"):
        pieces.append(piece)
        opened.append(end)
        at = int(np.searchsorted(ways["until"].to_numpy(), end))
        end = int(ways["ends"].iloc[at]) if at < len(ways) else end
    return pd.DataFrame({"client": pdf["client"].iloc[0], "route": pdf["route"].iloc[0], "run": pdf["run"].iloc[0],
                         "piece": pieces, "open_until": opened})


def _count(pdf: pd.DataFrame, width: int) -> pd.DataFrame:
    """Requests per window in one piece; those before ``open_until`` belong to the window before."""
    t = np.sort(pdf["t"].to_numpy())
    after = _next_start(t, width)
    until = pdf["open_until"].iloc[0]
    at = int(np.searchsorted(t, until))
    starts, counts = ([int(until) - width], [at]) if at else ([], [])
    while at < len(t):
        starts.append(int(t[at]))
        counts.append(int(after[at]) - at)
        at = int(after[at])
    return pd.DataFrame({"client": pdf["client"].iloc[0], "route": pdf["route"].iloc[0], "start": starts, "n": counts})


def rate_limit_audit(calls: DataFrame, limit: int = 120, piece_minutes: int = 1440) -> DataFrame:
    """Windows of a minute in which a client called a route more than ``limit`` times. The first
    request opens a window, and the first one a minute or more later opens the next.

    So every window depends on the one before, back to a pause. An empty clock minute is always
    such a pause, which splits calls into runs that count on their own, and runs without two
    neighbouring minutes above the limit can't exceed it. Only the others are followed window by
    window. Long runs are cut into pieces: each piece first tells how it would pass on any window
    left open before it, a short table from which all pieces learn where their windows begin, so
    that no task holds more than one piece of one client's calls.
    """
    calls = calls.select(client_address().alias("client"), "route", F.unix_micros("received_at").alias("t")).withColumn(
        "minute", F.floor(F.col("t") / MINUTE))
    minutes = calls.groupBy("client", "route", "minute").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("client", "route").orderBy("minute")
    joined = F.coalesce(F.lag("minute").over(w) == F.col("minute") - 1, F.lit(False))
    minutes = minutes.withColumn("pair", F.col("n") + F.when(joined, F.lag("n").over(w)).otherwise(0)).withColumn(
        "run", F.max(F.when(~joined, F.col("minute"))).over(w))
    runs = minutes.groupBy(*RUN).agg(F.max("minute").alias("last"), F.max("pair").alias("pair")).where(
        F.col("pair") > limit)
    minutes = minutes.join(runs.drop("pair"), RUN).select("client", "route", "minute", "run", "last")
    busy = (calls.join(minutes, ["client", "route", "minute"])
            .withColumn("piece", F.floor((F.col("minute") - F.col("run")) / piece_minutes))
            .withColumn("begin", (F.col("run") + F.col("piece") * piece_minutes) * MINUTE))
    key = "client string, route string, run long, piece long"
    ways = (busy.where(F.col("last") - F.col("run") >= piece_minutes).groupBy(*RUN, "piece")
            .applyInPandas(lambda p: _ways_through(p, MINUTE), f"{key}, until long, ends long"))
    opened = ways.groupBy(*RUN).applyInPandas(_follow, f"{key}, open_until long")
    counted = (busy.join(opened, [*RUN, "piece"], "left").na.fill(NOTHING_OPEN, ["open_until"])
               .groupBy(*RUN, "piece")
               .applyInPandas(lambda p: _count(p, MINUTE), "client string, route string, start long, n long"))
    return (counted.groupBy("client", "route", "start").agg(F.sum("n").alias("requests"))
            .where(F.col("requests") > limit)
            .select("client", "route", F.timestamp_micros("start").alias("window_start"), "requests",
                    (F.col("requests") - limit).alias("limited")))


RATE_LIMIT_AUDIT_SQL = r"""
WITH RECURSIVE c AS (
  SELECT trim(split_part(coalesce(nullif(forwarded_for, ''), nullif(remote_addr, ''), 'unknown'), ',', 1)) AS client,
    route, received_at AS t FROM request_log),
w AS (
  SELECT client, route, min(t) AS s FROM c GROUP BY client, route
  UNION ALL
  SELECT w.client, w.route, min(c.t) FROM w JOIN c
    ON c.client = w.client AND c.route = w.route AND c.t >= w.s + INTERVAL 60 SECONDS
  GROUP BY w.client, w.route)
SELECT w.client, w.route, s AS window_start, count(*) AS requests, count(*) - 120 AS limited
FROM w JOIN c ON c.client = w.client AND c.route = w.route AND c.t >= s AND c.t < s + INTERVAL 60 SECONDS
GROUP BY w.client, w.route, s HAVING count(*) > 120
"""

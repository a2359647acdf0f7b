"""Approximate answers stay within their tolerances of brute-force exact values."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from rillet.operators import calls as cl
from rillet.operators import events as ev
from rillet.operators import tickets as tk
from rillet.functions.text import strip_unicode
from rillet.functions.timestamps import seconds_between, utc_date


def _dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_actor_estimates_within_five_percent(spark, data_root):
    rows = spark.read.parquet(os.path.join(_dir(data_root), "event_rows.parquet"))
    est = {(r[0], r[1]): r[2] for r in ev.approx_actors(rows).collect()}
    dated = ev.with_event_date(ev.categorize_events(ev.drop_untyped_events(rows)))
    exact = {(r[0], r[1]): r[2] for r in dated.where("event_date is not null and user_ref is not null")
             .groupBy("event_date", "event_category").agg(F.countDistinct("user_ref")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_distinct_sender_estimates_within_five_percent(spark, data_root):
    t = spark.read.parquet(os.path.join(_dir(data_root), "tickets.parquet"))
    est = {r[0]: r[1] for r in tk.approx_daily_senders(t).collect()}
    exact = {r[0]: r[1] for r in t.groupBy(utc_date("received_at")).agg(
        F.countDistinct(F.lower(strip_unicode("sender_email")))).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_latency_quantiles_within_rank_or_value_tolerance(spark, data_root):
    calls = cl.distinct_calls(spark.read.parquet(os.path.join(_dir(data_root), "invocations.parquet")))
    groups = defaultdict(list)
    for r in calls.select("runtime", utc_date("started_at").alias("d"),
                          seconds_between("started_at", "ended_at").alias("s")).collect():
        groups[(r["runtime"], r["d"])].append(r["s"])

    def exact(vals, q):
        vals = sorted(vals)
        return vals[min(len(vals), max(1, math.ceil(q * len(vals) - 1e-9))) - 1]

    for row in cl.latency_quantiles(calls).collect():
        vals = groups[(row["runtime"], row["call_date"])]
        assert row["calls"] == len(vals)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v, e = row[name], exact(vals, q)
            assert exact(vals, max(q - 0.01, 0)) <= v <= exact(vals, min(q + 0.01, 1)) or abs(v - e) <= 0.05 * abs(e)

# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import datetime as dt
import json


from helpers import rows
from oracle import assert_matches
from rillet.operators import posts as po
from rillet.plans import posts as plans

REQ = "request_id long, requested_at timestamp, caller string, post_ids array<long>"
RESP = "post_id long, fetched_at timestamp, status_code int, payload string, transport_error string"
T0 = dt.datetime(2026, 5, 1)


def test_validation_and_first_seen_order(spark):
    reqs = spark.createDataFrame([(1, T0, "c", [3, 1, 3, 2]), (2, T0, "c", []), (3, T0, "c", [1, 0]),
                                  (4, T0, "c", [1] * 21), (5, T0, "c", None), (6, T0, "c", [1, None]),
                                  (7, T0, "c", [5] * 20)], REQ)
    v = po.validate_id_batches(reqs)
    assert rows(v) == [(1, True, None, [3, 1, 2]), (2, False, po.NO_IDS, None), (3, False, po.NOT_POSITIVE, None),
                       (4, False, po.TOO_MANY, None), (5, False, po.NO_IDS, None),
                       (6, False, po.NOT_POSITIVE, None), (7, True, None, [5])]
    assert rows(po.dedupe_first_seen(v)) == [(1, 0, 3), (1, 1, 1), (1, 2, 2), (7, 0, 5)]


def test_resolution_messages_and_latest_fetch(spark):
    later = T0 + dt.timedelta(hours=1)
    good = json.dumps({"userId": 9, "id": 77, "title": "t", "body": "b"})
    resp = spark.createDataFrame([
        (1, T0, 500, "", None), (1, later, 200, good, None),
        (2, later, 404, "{}", None),
        (3, later, 503, "", None), (3, later, None, None, "timeout"),
        (4, later, None, None, None),
        (5, later, 200, json.dumps({"userId": "9", "id": 5.5}), None),
        (6, later, 200, "[1]", None),
    ], RESP)
    pairs = spark.createDataFrame([(1, i, i) for i in range(8)], "request_id long, pos int, post_id long")
    got = {r["post_id"]: (r["user_id"], r["data_id"], r["title"], r["body"], r["error"])
           for r in po.lookup_posts(pairs, resp).collect()}
    assert got[1] == (9, 77, "t", "b", None)
    assert got[2][4] == "Post not found" and got[7][4] == "Post not found" and got[0][4] == "Post not found"
    assert got[3][4] == "Unexpected status code: 503"
    assert got[4][4] == "Request failed: "
    assert got[5] == (None, None, None, None, None) and got[6] == (None, None, None, None, None)


def test_report_prints_payload_id_and_none(spark):
    res = spark.createDataFrame([(1, 0, 5, 9, 55, "T", None, None), (1, 1, 6, None, None, None, None, "Post not found")],
                                "request_id long, pos int, post_id long, user_id long, data_id long, title string, "
                                "body string, error string")
    text = po.report_text(res).collect()[0]["report"]
    rule = "-" * 40
    assert text == f"Post ID: 55\nTitle: T\nBody: None\n{rule}\nPost ID: 6\nError: Post not found\n{rule}\n"


def test_cache_merge_is_idempotent(spark, tmp_path):
    later = T0 + dt.timedelta(hours=1)
    resp = spark.createDataFrame([(1, T0, 200, "a", None), (1, later, 500, "", None), (1, later, 500, "", None)],
                                 RESP)
    cache = plans.post_cache(spark, str(tmp_path / "c"))
    cache.merge(resp)
    once = rows(cache.read())
    cache.merge(resp.where("fetched_at = timestamp'2026-05-01 00:00:00'"))
    assert rows(cache.read()) == once == [(1, later, 500, "", None)]


def test_lookup_matches_duckdb_sql(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.01")
    assert_matches(plans.lookup_posts(spark, d), d, plans.LOOKUP_POSTS_SQL)

"""Post lookup by id: validate requests, de-duplicate ids, resolve each id, report.

A request holds at most 20 ids, so per-request arrays are small and bounded;
ids are resolved with one equi-join against the latest fetch per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.select import asc_nulls_last, desc_key, pick_one_per_key

MAX_IDS = 20
NO_IDS = "At least one post_id must be provided"
TOO_MANY = "Maximum of 20 posts allowed per request"
NOT_POSITIVE = "Post ID must be positive"
NOT_FOUND = "Post not found"
REPORT_RULE = "-" * 40

RESPONSE_COLUMNS = ["post_id", "fetched_at", "status_code", "payload", "transport_error"]


def validate_id_batches(requests: DataFrame, max_ids: int = MAX_IDS) -> DataFrame:
    """``valid``, the first failing ``error`` and the de-duplicated ``ids`` of each request.

    Checks in order: at least one id; at most ``max_ids`` before de-duplication;
    every id positive.  ``array_distinct`` keeps first occurrences in order.
    """
    ids = F.col("post_ids")
    error = (F.when(ids.isNull() | (F.size(ids) == 0), F.lit(NO_IDS))
             .when(F.size(ids) > max_ids, F.lit(f"Maximum of {max_ids} posts allowed per request"))
             .when(F.exists(ids, lambda x: x.isNull() | (x <= 0)), F.lit(NOT_POSITIVE)))
    return requests.select(
        "request_id", error.isNull().alias("valid"), error.alias("error"),
        F.when(error.isNull(), F.array_distinct(ids)).alias("ids"))


def dedupe_first_seen(validated: DataFrame) -> DataFrame:
    """One row per (valid request, distinct id) with ``pos`` from 0 in first-seen order."""
    return (validated.where("valid")
            .select("request_id", F.posexplode("ids").alias("pos", "post_id"))
            .withColumn("pos", F.col("pos").cast("int")))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The current fetch of each post: latest ``fetched_at``, then smallest status (null last),
    then smallest payload (null last).  Combined map-side, so a post fetched very often is cheap."""
    order = [desc_key("fetched_at"), *asc_nulls_last("status_code"), *asc_nulls_last("payload")]
    return pick_one_per_key(responses.select(*RESPONSE_COLUMNS), ["post_id"], order)


def resolve(responses: DataFrame) -> DataFrame:
    """``post_id`` -> ``user_id, data_id, title, body, error`` of the current fetch."""
    latest = latest_responses(responses)
    ok = F.col("status_code") == 200
    parsed = J.extract(latest.withColumn("_payload", F.when(ok, F.col("payload"))), "_payload", {
        "user_id": ("$.userId", "integer"), "data_id": ("$.id", "integer"),
        "title": ("$.title", "string"), "body": ("$.body", "string"),
    })
    error = (F.when(F.col("status_code").isNull(),
                    F.concat(F.lit("Request failed: "), F.coalesce("transport_error", F.lit(""))))
             .when(F.col("status_code") == 404, F.lit(NOT_FOUND))
             .when(~ok, F.concat(F.lit("Unexpected status code: "), F.col("status_code").cast("string"))))
    return parsed.select("post_id", "user_id", "data_id", "title", "body", error.alias("error"))


def lookup_posts(pairs: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve every (request, pos, post_id); an id without any fetch is ``Post not found``.

    The resolved side has one row per post; popular posts make the requesting
    side skewed, which adaptive execution splits (or broadcasts when small).
    """
    resolved = resolve(responses).withColumn("_fetched", F.lit(True))
    joined = pairs.join(resolved, "post_id", "left")
    return joined.select(
        "request_id", "pos", "post_id", "user_id", "data_id", "title", "body",
        F.when(F.col("_fetched").isNull(), F.lit(NOT_FOUND)).otherwise(F.col("error")).alias("error"),
    )


def collect_results(results: DataFrame) -> DataFrame:
    """Per request: ``count``, ``failed`` and the ``results`` in ``pos`` order (at most 20 each)."""
    item = F.struct("pos", "post_id", "user_id", "data_id", "title", "body", "error")
    return results.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.sort_array(F.collect_list(item)).alias("results"),
    )


def _py_str(c):
    # Text as Python's str() prints it: a missing value prints None.
    return F.coalesce(c.cast("string"), F.lit("None"))


def report_text(results: DataFrame) -> DataFrame:
    """Plain-text report per request: id/title/body of found posts or id/error, each ruled off."""
    found = F.concat(F.lit("Post ID: "), _py_str(F.col("data_id")), F.lit("\nTitle: "), _py_str(F.col("title")),
                     F.lit("\nBody: "), _py_str(F.col("body")), F.lit("\n"))
    failed = F.concat(F.lit("Post ID: "), _py_str(F.col("post_id")), F.lit("\nError: "), F.col("error"),
                      F.lit("\n"))
    block = F.concat(F.when(F.col("error").isNull(), found).otherwise(failed), F.lit(REPORT_RULE + "\n"))
    return (results.select("request_id", "pos", block.alias("block"))
            .groupBy("request_id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "block"))),
                                          lambda s: s["block"]), "").alias("report")))

"""Post lookup jobs over ``id_requests`` and ``post_responses`` (stored fetch results)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.select import asc_nulls_last, desc_key
from rillet.operators import posts as po
from rillet.session import new_run_dir
from rillet.sources.sinks import write_text_reports
from rillet.sources.tables import read_table
from rillet.sources.upsert import UpsertTable


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "id_requests")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_responses")


def validate_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, first error and de-duplicated ids of each lookup request."""
    return po.validate_id_batches(_requests(spark, data_dir))


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct id of each valid request, in first-seen order."""
    return po.dedupe_first_seen(po.validate_id_batches(_requests(spark, data_dir)))


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = po.dedupe_first_seen(po.validate_id_batches(_requests(spark, data_dir)))
    return po.lookup_posts(pairs, _responses(spark, data_dir))


def lookup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested id resolved to its data or an error message."""
    return _results(spark, data_dir)


def post_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lookup job: one ordered result list per request, or its validation error."""
    validated = po.validate_id_batches(_requests(spark, data_dir))
    pairs = po.dedupe_first_seen(validated)
    per_request = po.collect_results(po.lookup_posts(pairs, _responses(spark, data_dir)))
    return validated.join(per_request, "request_id", "left").select(
        "request_id", "valid", "error", "count", "failed", "results")


def collect_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: result count, failures and ids in result order."""
    per = po.collect_results(_results(spark, data_dir))
    return per.select("request_id", "count", "failed",
                      F.transform("results", lambda r: r["post_id"]).alias("post_ids"))


def post_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain-text report per valid request, each also written as a text file of its own."""
    reports = po.report_text(_results(spark, data_dir))
    out = new_run_dir(spark, "post_reports")
    reports.write.parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    write_text_reports(written, f"{out}/text", "request_id")
    return written


def post_lookup_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup results per outcome message (null is success)."""
    return _results(spark, data_dir).groupBy("error").agg(F.count(F.lit(1)).alias("results"))


def most_requested_posts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` post ids in the most valid requests (each request counts an id once)."""
    pairs = po.dedupe_first_seen(po.validate_id_batches(_requests(spark, data_dir)))
    counts = pairs.groupBy("post_id").agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col("post_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "post_id", "requests")


def post_cache(spark: SparkSession, path: str) -> UpsertTable:
    """The post cache keyed by ``post_id``: the latest fetch wins (status, then payload break ties)."""
    order = lambda: [desc_key("fetched_at"), *asc_nulls_last("status_code"), *asc_nulls_last("payload")]
    return UpsertTable(spark, path, ["post_id"], order)


def post_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every stored fetch into a post cache and return its current rows."""
    cache = post_cache(spark, new_run_dir(spark, "post_cache"))
    cache.merge(_responses(spark, data_dir).select(*po.RESPONSE_COLUMNS))
    return cache.read().select(*po.RESPONSE_COLUMNS)


# DuckDB SQL stating the same results for lookup_posts, an independent second implementation.
LOOKUP_POSTS_SQL = r"""
WITH v AS (
  SELECT request_id, post_ids FROM id_requests
  WHERE post_ids IS NOT NULL AND len(post_ids) BETWEEN 1 AND 20
    AND NOT list_bool_or(list_transform(post_ids, lambda x: x IS NULL OR x <= 0))
), e AS (
  SELECT request_id, u.x AS post_id, u.i AS i FROM v,
    LATERAL (SELECT unnest(post_ids) AS x, generate_subscripts(post_ids, 1) AS i) u
), firsts AS (
  SELECT request_id, post_id, min(i) AS i FROM e GROUP BY ALL
), pairs AS (
  SELECT request_id, post_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY i) - 1 AS INT) AS pos
  FROM firsts
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC,
      status_code ASC NULLS LAST, payload ASC NULLS LAST) AS rn FROM post_responses) WHERE rn = 1
), resolved AS (
  SELECT post_id, status_code, transport_error,
    CASE WHEN status_code = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM latest
)
SELECT request_id, pos, pairs.post_id,
  CASE WHEN json_type(p, '$.userId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(p, '$.userId') AS BIGINT) END
    AS user_id,
  CASE WHEN json_type(p, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(p, '$.id') AS BIGINT) END AS data_id,
  CASE WHEN json_type(p, '$.title') = 'VARCHAR' THEN json_extract_string(p, '$.title') END AS title,
  CASE WHEN json_type(p, '$.body') = 'VARCHAR' THEN json_extract_string(p, '$.body') END AS body,
  CASE WHEN resolved.post_id IS NULL OR status_code = 404 THEN 'Post not found'
       WHEN status_code IS NULL THEN 'Request failed: ' || coalesce(transport_error, '')
       WHEN status_code <> 200 THEN 'Unexpected status code: ' || status_code END AS error
FROM pairs LEFT JOIN resolved USING (post_id)
"""

MOST_REQUESTED_POSTS_SQL = f"""
WITH l AS ({LOOKUP_POSTS_SQL}),
c AS (SELECT post_id, count(*) AS requests FROM l GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, post_id) AS INT) AS rank, post_id, requests
FROM c ORDER BY requests DESC, post_id LIMIT 20
"""

POST_CACHE_MERGE_SQL = r"""
SELECT post_id, fetched_at, status_code, payload, transport_error FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, status_code ASC NULLS LAST,
    payload ASC NULLS LAST) AS rn FROM post_responses) WHERE rn = 1
"""

VALIDATE_ID_BATCHES_SQL = r"""
SELECT request_id, error IS NULL AS valid, error,
  CASE WHEN error IS NULL THEN list_distinct_ordered END AS ids
FROM (SELECT request_id,
  CASE WHEN post_ids IS NULL OR len(post_ids) = 0 THEN 'At least one post_id must be provided'
       WHEN len(post_ids) > 20 THEN 'Maximum of 20 posts allowed per request'
       WHEN list_bool_or(list_transform(post_ids, lambda x: x IS NULL OR x <= 0)) THEN 'Post ID must be positive'
  END AS error,
  list_filter(post_ids, lambda x, i: list_position(post_ids, x) = i) AS list_distinct_ordered
  FROM id_requests)
"""

POST_LOOKUP_ERROR_SUMMARY_SQL = f"SELECT error, count(*) AS results FROM ({LOOKUP_POSTS_SQL}) GROUP BY error"

COLLECT_RESPONSES_SQL = f"""
SELECT request_id, count(*) AS count, count(error) AS failed, list(post_id ORDER BY pos) AS post_ids
FROM ({LOOKUP_POSTS_SQL}) GROUP BY request_id
"""

POST_REPORT_TEXT_SQL = f"""
SELECT request_id, string_agg(
  CASE WHEN error IS NULL THEN 'Post ID: ' || coalesce(CAST(data_id AS VARCHAR), 'None') || chr(10) || 'Title: '
       || coalesce(title, 'None') || chr(10) || 'Body: ' || coalesce(body, 'None') || chr(10)
       ELSE 'Post ID: ' || CAST(post_id AS VARCHAR) || chr(10) || 'Error: ' || error || chr(10) END
  || repeat('-', 40) || chr(10), '' ORDER BY pos) AS report
FROM ({LOOKUP_POSTS_SQL}) GROUP BY request_id
"""

DEDUPE_FIRST_SEEN_SQL = f"SELECT request_id, pos, post_id FROM ({LOOKUP_POSTS_SQL})"

POST_LOOKUP_SQL = f"""
WITH v AS ({VALIDATE_ID_BATCHES_SQL}),
l AS (SELECT request_id, count(*) AS count, count(error) AS failed,
        list({{'pos': pos, 'post_id': post_id, 'user_id': user_id, 'data_id': data_id, 'title': title, 'body': body,
               'error': error}} ORDER BY pos) AS results
      FROM ({LOOKUP_POSTS_SQL}) GROUP BY request_id)
SELECT v.request_id, v.valid, v.error, l.count, l.failed, l.results FROM v LEFT JOIN l USING (request_id)
"""

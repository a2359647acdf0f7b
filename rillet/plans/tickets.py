"""Ticket jobs over ``tickets``, ``review_decisions`` and ``guides``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import tickets as tk
from rillet.session import new_run_dir
from rillet.sources.tables import read_table


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.triage(read_table(spark, data_dir, "tickets"))


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_decisions")


def _guides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guides")


def parse_ticket_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked classification of every distinct ticket."""
    return tk.parse_classification(tk.distinct_tickets(read_table(spark, data_dir, "tickets"))).select(
        "email_id", "intent", "urgency", "topic", "summary", "valid")


def triage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every distinct ticket."""
    return _routed(spark, data_dir).select("email_id", "intent", "urgency", "route")


def attach_ticket_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles or bug reference, and customer tier, per routed ticket."""
    return tk.attach_context(_routed(spark, data_dir), _guides(spark, data_dir)).select(
        "email_id", "route", "search_results", "tier")


def build_draft_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply-drafting prompt of every drafted ticket."""
    return tk.draft_prompts(tk.attach_context(_routed(spark, data_dir), _guides(spark, data_dir)))


def build_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets waiting for a human decision."""
    return tk.review_queue(_routed(spark, data_dir)).drop("received_at")


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every queued ticket after its first decision."""
    return tk.apply_decisions(tk.review_queue(_routed(spark, data_dir)), _decisions(spark, data_dir)).drop(
        "decided_at")


def sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier and still open tickets of each ticket's sender at the time it came."""
    return tk.sender_history(_routed(spark, data_dir), _decisions(spark, data_dir))


def ticket_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ticket job; writes the drafting prompts, the review queue and the final replies."""
    run = new_run_dir(spark, "ticket_workflow")
    routed = _routed(spark, data_dir)
    tk.draft_prompts(tk.attach_context(routed, _guides(spark, data_dir))).write.parquet(f"{run}/prompts")
    tk.review_queue(routed).write.parquet(f"{run}/review_queue")
    tk.final_outcomes(routed, _decisions(spark, data_dir)).write.parquet(f"{run}/outcomes")
    return spark.read.parquet(f"{run}/outcomes")


def ticket_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per route and urgency."""
    return tk.route_summary(_routed(spark, data_dir))


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from a queued ticket's arrival to its first decision."""
    return tk.review_turnaround(_routed(spark, data_dir), _decisions(spark, data_dir))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per day."""
    return tk.approx_daily_senders(read_table(spark, data_dir, "tickets"))


# DuckDB SQL stating the same results, independent second implementations used by the tests.
ROUTED_TICKETS_SQL = r"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email_id ORDER BY received_at,
             classification ASC NULLS LAST) AS rn FROM tickets) WHERE rn = 1),
c AS (SELECT * EXCLUDE (cj), cj, coalesce(json_type(cj) = 'OBJECT', false) AS obj
      FROM (SELECT *, CASE WHEN json_valid(classification) THEN classification END AS cj FROM d)),
f AS (SELECT *,
  CASE WHEN obj AND json_type(cj, '$.intent') = 'VARCHAR' THEN json_extract_string(cj, '$.intent') END AS i,
  CASE WHEN obj AND json_type(cj, '$.urgency') = 'VARCHAR' THEN json_extract_string(cj, '$.urgency') END AS u,
  obj AND json_type(cj, '$.topic') = 'VARCHAR' AND json_type(cj, '$.summary') = 'VARCHAR' AS ts
  FROM c),
v AS (SELECT *, coalesce(i IN ('question', 'bug', 'billing', 'feature', 'complex')
                 AND u IN ('low', 'medium', 'high', 'critical') AND ts, false) AS valid FROM f),
r AS (SELECT *, CASE WHEN valid THEN i END AS intent, CASE WHEN valid THEN u END AS urgency FROM v)
SELECT *, CASE WHEN intent = 'billing' OR urgency = 'critical' THEN 'human_review'
               WHEN intent IN ('question', 'feature') THEN 'search_documentation'
               WHEN intent = 'bug' THEN 'bug_tracking' WHEN intent = 'complex' THEN 'draft_response' END AS route
FROM r
"""

TRIAGE_TICKETS_SQL = f"SELECT email_id, intent, urgency, route FROM ({ROUTED_TICKETS_SQL})"

REVIEW_QUEUE_SQL = f"""
SELECT email_id, sender_email,
  CASE WHEN route = 'human_review' THEN '' ELSE coalesce(draft_response, '') END AS draft, urgency, intent,
  CASE WHEN route = 'human_review' THEN 'triage' ELSE 'draft' END AS reason, received_at
FROM ({ROUTED_TICKETS_SQL})
WHERE route = 'human_review'
   OR ((route IS NULL OR route <> 'human_review') AND (urgency IN ('high', 'critical') OR intent = 'complex'))
"""

BUILD_REVIEW_QUEUE_SQL = f"SELECT email_id, sender_email, draft, urgency, intent, reason FROM ({REVIEW_QUEUE_SQL})"

APPLY_REVIEW_DECISIONS_SQL = f"""
WITH q AS ({REVIEW_QUEUE_SQL}),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email_id ORDER BY decided_at, reviewer COLLATE "C",
        CASE WHEN approved THEN 0 WHEN NOT approved THEN 1 ELSE 2 END) AS rn FROM review_decisions) WHERE rn = 1)
SELECT q.email_id, CASE WHEN d.email_id IS NULL THEN 'pending' WHEN d.approved THEN 'send_reply' ELSE 'closed' END
    AS outcome,
  CASE WHEN d.approved THEN coalesce(d.edited_response, q.draft) END AS reply
FROM q LEFT JOIN d USING (email_id)
"""

TICKET_ROUTE_SUMMARY_SQL = f"SELECT route, urgency, count(*) AS tickets FROM ({ROUTED_TICKETS_SQL}) GROUP BY ALL"

PARSE_TICKET_CLASSIFICATION_SQL = f"""
SELECT email_id, intent, urgency,
  CASE WHEN valid THEN json_extract_string(cj, '$.topic') END AS topic,
  CASE WHEN valid THEN json_extract_string(cj, '$.summary') END AS summary, valid
FROM ({ROUTED_TICKETS_SQL})
"""

REVIEW_TURNAROUND_SQL = f"""
WITH q AS ({REVIEW_QUEUE_SQL}),
d AS (SELECT email_id, min(decided_at) AS decided_at FROM review_decisions GROUP BY email_id)
SELECT q.email_id, q.received_at, d.decided_at,
  (epoch_us(d.decided_at) - epoch_us(q.received_at)) / 60e6 AS minutes
FROM q JOIN d USING (email_id)
"""

TICKET_WORKFLOW_SQL = f"""
WITH r AS ({ROUTED_TICKETS_SQL}),
a AS ({APPLY_REVIEW_DECISIONS_SQL})
SELECT r.email_id, r.route, a.email_id IS NOT NULL AS needs_review,
  CASE WHEN a.email_id IS NOT NULL THEN a.outcome ELSE 'send_reply' END AS outcome,
  CASE WHEN a.email_id IS NOT NULL THEN a.reply ELSE coalesce(r.draft_response, '') END AS reply
FROM r LEFT JOIN a USING (email_id)
"""

TICKET_REVIEW_STREAM_SQL = f"SELECT * FROM ({APPLY_REVIEW_DECISIONS_SQL}) WHERE outcome <> 'pending'"

ATTACH_TICKET_CONTEXT_SQL = f"""
WITH r AS ({ROUTED_TICKETS_SQL}),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY guide_name ORDER BY version DESC, updated_at DESC)
        AS rn FROM guides WHERE kind = 'article') WHERE rn = 1),
a AS (SELECT intent, topic, list(text ORDER BY guide_name COLLATE "C") AS articles FROM g GROUP BY ALL)
SELECT r.email_id, r.route,
  CASE WHEN r.route = 'search_documentation' THEN coalesce(a.articles, [])
       WHEN r.route = 'bug_tracking' THEN ['Bug ticket BUG-' || r.email_id || ' created'] END AS search_results,
  coalesce(element_at(r.customer_history, 'tier')[1], 'standard') AS tier
FROM r LEFT JOIN a ON a.intent = r.intent AND a.topic = json_extract_string(r.cj, '$.topic') AND r.valid
"""

BUILD_DRAFT_PROMPTS_SQL = f"""
WITH c AS ({ATTACH_TICKET_CONTEXT_SQL}),
r AS ({ROUTED_TICKETS_SQL})
SELECT c.email_id, concat_ws(chr(10), 'Email: ' || r.email_content, 'Intent: ' || coalesce(r.intent, 'unknown'),
  'Urgency: ' || coalesce(r.urgency, 'medium'),
  CASE WHEN len(c.search_results) > 0
       THEN 'Context:' || chr(10) || array_to_string(list_transform(c.search_results, lambda x: '- ' || x), chr(10)) END,
  CASE WHEN r.customer_history IS NOT NULL AND cardinality(r.customer_history) > 0
       THEN 'Customer tier: ' || c.tier END) AS prompt
FROM c JOIN r USING (email_id) WHERE r.route IS NULL OR r.route <> 'human_review'
"""

SENDER_HISTORY_SQL = f"""
WITH q AS (SELECT DISTINCT email_id FROM ({REVIEW_QUEUE_SQL})),
d AS (SELECT email_id, min(decided_at) AS decided_at FROM review_decisions GROUP BY email_id),
t AS (SELECT r.email_id, lower(regexp_replace(sender_email, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS sender, received_at, q.email_id IS NOT NULL AS queued, decided_at
      FROM ({ROUTED_TICKETS_SQL}) r LEFT JOIN q USING (email_id) LEFT JOIN d USING (email_id))
SELECT a.email_id, a.sender, count(b.email_id) AS earlier_tickets,
  count(b.email_id) FILTER (b.queued AND (b.decided_at IS NULL OR b.decided_at > a.received_at)) AS open_tickets,
  max(b.received_at) AS last_received_at
FROM t a LEFT JOIN t b ON a.sender = b.sender AND (b.received_at, b.email_id) < (a.received_at, a.email_id)
GROUP BY ALL
"""

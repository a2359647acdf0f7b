"""Model-assisted and extractive jobs whose output has no single right answer.

The model-driven ones take an optional ``model``; without one they read the
replies that a model gave before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import catalog as cat
from rillet.operators import conversations as cv
from rillet.operators import corpus as cp
from rillet.operators import posts as po
from rillet.operators import reports as rp
from rillet.operators import search as se
from rillet.operators import structured as st
from rillet.operators import tickets as tk
from rillet.plans.conversations import CLEAN_CONVERSATIONS_SQL, REASSEMBLE_STREAMED_RESPONSES_SQL
from rillet.plans.tickets import ROUTED_TICKETS_SQL
from rillet.session import materialize, new_run_dir
from rillet.sources.sinks import write_text_reports
from rillet.sources.tables import read_table


def route_queries(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Route each cleaned user question by the routing model's decision, stored or asked for now."""
    questions = (cv.clean_conversations(read_table(spark, data_dir, "chat_messages"))
                 .where(F.col("role") == "user").select("conv_id", "turn", F.col("content").alias("question")))
    if model is None:
        replies = read_table(spark, data_dir, "route_replies").dropDuplicates(["conv_id", "turn"])
    else:  # written once, as calls are side effects
        replies = materialize(st.infer_text(questions, model, ["conv_id", "turn"], ["question"]), "route-replies").withColumnRenamed("raw_response", "reply")
    decided = questions.join(replies.select("conv_id", "turn", F.col("reply").alias("decision")), ["conv_id", "turn"], "left")
    return st.route_queries(decided, "decision")


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user question with the agent it went to, its answer, the tools called and the time taken."""
    return cv.question_answers(route_queries(spark, data_dir), read_table(spark, data_dir, "chat_messages"))


def search_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five help articles that match each question of the search agent best."""
    searched = route_queries(spark, data_dir).where(F.col("route") == "search_agent")
    return se.best_articles(searched, read_table(spark, data_dir, "guides"), ["conv_id", "turn"])


TICKET_FIELDS = {c: (f"$.{c}", "string") for c in ("intent", "urgency", "topic", "summary")}
TICKET_ENUMS = {"intent": tk.INTENTS, "urgency": tk.URGENCIES}


def classify_tickets_with_model(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Each distinct ticket's typed, enum-checked classification from the model's reply, stored or asked for now."""
    tickets = tk.distinct_tickets(read_table(spark, data_dir, "tickets")).select("email_id", "email_content")
    if model is not None:
        return materialize(st.infer_structured(tickets, model, ["email_id"], ["email_content"], TICKET_FIELDS, TICKET_ENUMS), "classified-tickets")
    replies = tickets.select("email_id").join(read_table(spark, data_dir, "ticket_replies"), "email_id", "left")
    return st.parse_records(replies.withColumnRenamed("reply", "raw_response"), "raw_response", TICKET_FIELDS, TICKET_ENUMS).select("email_id", *TICKET_FIELDS, "valid", "raw_response")


def compare_ticket_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per pair of stored and new route; the tickets whose route changes are listed in a file of their own."""
    replies = st.parse_records(read_table(spark, data_dir, "ticket_replies"), "reply", TICKET_FIELDS, TICKET_ENUMS)
    compared = materialize(tk.compare_classifications(tk.triage(read_table(spark, data_dir, "tickets")), tk.route_tickets(replies)), "compared-tickets")
    tk.changed_routes(compared).write.parquet(new_run_dir(spark, "changed-routes"))
    return tk.route_changes(compared)


def summarize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup result: short title, summary and languages, or the failure message."""
    pairs = po.dedupe_first_seen(po.validate_id_batches(read_table(spark, data_dir, "id_requests")))
    return cp.summarize_posts(po.lookup_posts(pairs, read_table(spark, data_dir, "post_responses")))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.read_text_objects(read_table(spark, data_dir, "file_entries"))


def summarize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extractive summary and key terms per stored text file."""
    return cp.summarize_documents(_texts(spark, data_dir))


def document_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functions and classes of stored Python files; the Markdown per file is written beside them."""
    py = _texts(spark, data_dir).where(F.col("path").endswith(".py") & F.col("text").isNotNull())
    run = new_run_dir(spark, "document_code")
    cp.document_code(py).write.parquet(f"{run}/definitions")
    defs = spark.read.parquet(f"{run}/definitions")
    cp.code_markdown(defs).write.parquet(f"{run}/markdown")
    return defs


def extract_structured_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings, config pairs, table cells and JSON fields of stored files."""
    return cp.extract_structured_data(_texts(spark, data_dir))


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = rp.current_sections(read_table(spark, data_dir, "report_sections"))
    return cur.groupBy("report_id").agg(
        F.min_by("topic", "pos").alias("topic"),
        F.sort_array(F.collect_list(F.struct("pos", "name", "description"))).alias("planned"))


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.plan_sections(read_table(spark, data_dir, "plan_replies")).select("report_id", "topic", "sections")


def fan_out_sections(spark: SparkSession, data_dir: str, planner=None, writer=None) -> DataFrame:
    """Sections planned per report topic, each written from its name and description alone.

    Without models, stored plans and texts are used.
    """
    if planner is None and writer is None:
        return st.write_planned_sections(_plans(spark, data_dir), read_table(spark, data_dir, "report_sections"))
    return materialize(st.fan_out_sections(_topics(spark, data_dir), planner or st.RecordedPlanner(), writer or st.TemplateWriter(), "report_id"), "fan-out")


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full report per planned topic; each is also stored as a text file."""
    plans = materialize(_plans(spark, data_dir), "report-plans")
    sections = st.write_planned_sections(plans, read_table(spark, data_dir, "report_sections"))
    reports = materialize(rp.finish_reports(plans, sections), "reports")
    write_text_reports(reports.where(F.col("final_report").isNotNull()), new_run_dir(spark, "report-files"), "report_id", "final_report")
    return reports


def refine_until_accepted(spark: SparkSession, data_dir: str, generator=None, grader=None, max_rounds: int = 5) -> DataFrame:
    """Drafts per report topic, regenerated from feedback until accepted or out of rounds.

    Without models, the stored rounds of drafting and grading are followed.
    """
    if generator is None and grader is None:
        replies = read_table(spark, data_dir, "draft_replies")
        topics = _topics(spark, data_dir).select("report_id", "topic")
        return st.replay_drafts(topics, replies, max_rounds)
    topics = _topics(spark, data_dir).select("report_id", "topic")
    return st.refine_until_accepted(topics, generator or st.DetailGenerator(), grader or st.LengthGrader(),
                                    max_rounds, "report_id", new_run_dir(spark, "refine"))


# DuckDB SQL stating the same results, an independent second implementation.
ROUTE_QUERIES_SQL = f"""
SELECT q.conv_id, q.turn, q.content AS question, r.reply AS decision,
  CASE WHEN contains(lower(r.reply), 'math') THEN 'math_agent' ELSE 'search_agent' END AS route
FROM ({CLEAN_CONVERSATIONS_SQL}) q LEFT JOIN (SELECT DISTINCT * FROM route_replies) r USING (conv_id, turn) WHERE q.role = 'user'
"""

QUESTION_ANSWERS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages),
s AS (SELECT m.*, last_value(CASE WHEN role = 'user' THEN turn END IGNORE NULLS) OVER (PARTITION BY conv_id ORDER BY turn) AS asked,
        coalesce(content, t.text) AS said
      FROM m LEFT JOIN ({REASSEMBLE_STREAMED_RESPONSES_SQL}) t USING (conv_id, turn)),
a AS (SELECT conv_id, asked, arg_max(struct_pack(said, sent_at), turn) AS a FROM s WHERE role = 'assistant' AND said <> '' GROUP BY ALL),
c AS (SELECT conv_id, asked, turn, unnest(json_extract(tool_calls, '$[*]')) AS call, generate_subscripts(json_extract(tool_calls, '$[*]'), 1) AS i
      FROM s WHERE role = 'assistant' AND json_valid(tool_calls) AND json_type(CASE WHEN json_valid(tool_calls) THEN tool_calls END) = 'ARRAY'),
n AS (SELECT conv_id, asked, list(json_extract_string(call, '$.name') ORDER BY turn, i) AS tools FROM c WHERE json_type(call, '$.name') = 'VARCHAR' GROUP BY ALL)
SELECT q.conv_id, q.turn, q.question, q.route, a.a.said AS answer, coalesce(n.tools, []) AS tools,
  (epoch_us(a.a.sent_at) - epoch_us(m.sent_at)) / 1e6 AS seconds
FROM ({ROUTE_QUERIES_SQL}) q JOIN m USING (conv_id, turn) LEFT JOIN a ON a.conv_id = q.conv_id AND a.asked = q.turn
LEFT JOIN n ON n.conv_id = q.conv_id AND n.asked = q.turn
"""

WRITE_REPORTS_SQL = r"""
WITH j AS (SELECT report_id, topic, CASE WHEN json_valid(reply) THEN reply::JSON END AS plan FROM plan_replies),
k AS (SELECT *, CASE WHEN json_type(plan) = 'OBJECT' AND json_type(plan, '$.sections') = 'ARRAY' THEN json_extract(plan, '$.sections[*]') END AS s FROM j),
p AS (SELECT report_id, topic, CASE WHEN len(list_filter(s, lambda x: coalesce(json_type(x, '$.name') = 'VARCHAR' AND json_type(x, '$.description') = 'VARCHAR', false))) = len(s)
                                    THEN s END AS s FROM k),
t AS (SELECT name, description, first(text ORDER BY written_at DESC, text COLLATE "C" NULLS LAST) AS text FROM report_sections GROUP BY ALL),
e AS (SELECT report_id, unnest(s) AS x, generate_subscripts(s, 1) AS i FROM p),
w AS (SELECT report_id, count(text) AS n, string_agg(text, chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY i) AS report
      FROM e JOIN t ON t.name = json_extract_string(x, '$.name') AND t.description = json_extract_string(x, '$.description') GROUP BY report_id)
SELECT p.report_id, p.topic, len(s) AS planned, CASE WHEN s IS NOT NULL THEN coalesce(n, 0) END AS written,
  CASE WHEN s IS NOT NULL THEN coalesce(report, '') END AS final_report
FROM p LEFT JOIN w USING (report_id)
"""

SEARCH_KNOWLEDGE_BASE_SQL = rf"""
WITH q AS (SELECT conv_id, turn, unnest(list_distinct(list_transform(regexp_extract_all(question, '[\p{{L}}\p{{Nd}}]+'), lambda x: lower(x)))) AS word
           FROM ({ROUTE_QUERIES_SQL}) WHERE route = 'search_agent'),
a AS (SELECT guide_name, list_transform(regexp_extract_all(arg_max(text, version), '[\p{{L}}\p{{Nd}}]+'), lambda x: lower(x)) AS words
      FROM guides WHERE kind = 'article' GROUP BY guide_name),
s AS (SELECT count(*) AS articles, avg(len(words)) AS mean_length FROM a),
w AS (SELECT guide_name, len(words) AS length, unnest(words) AS word FROM a),
f AS (SELECT guide_name, word, length, count(*) AS f, count(*) OVER (PARTITION BY word) AS n FROM w GROUP BY guide_name, word, length),
m AS (SELECT conv_id, turn, guide_name, round(sum(ln(1 + (articles - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
      FROM q JOIN f USING (word), s GROUP BY ALL)
SELECT conv_id, turn, row_number() OVER (PARTITION BY conv_id, turn ORDER BY score DESC, guide_name COLLATE "C") AS rank, guide_name, score
FROM m QUALIFY rank <= 5
"""

COMPARE_TICKET_CLASSIFIERS_SQL = f"""
WITH o AS ({ROUTED_TICKETS_SQL}),
n AS (SELECT email_id, intent, urgency, route FROM ({ROUTED_TICKETS_SQL.replace("FROM tickets", "FROM (SELECT t.* REPLACE (reply AS classification) FROM tickets t LEFT JOIN ticket_replies USING (email_id))")}))
SELECT o.route AS old_route, n.route AS new_route, count(*) AS tickets,
  count(*) FILTER (o.intent = n.intent) AS same_intent, count(*) FILTER (o.urgency = n.urgency) AS same_urgency
FROM o JOIN n USING (email_id) GROUP BY ALL
"""

# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import datetime as dt
import itertools
import json

from helpers import rows
from rillet.operators import tickets as tk

TICKETS = ("email_id string, received_at timestamp, sender_email string, email_content string, "
           "classification string, draft_response string, customer_history map<string,string>")
DECISIONS = "email_id string, decided_at timestamp, reviewer string, approved boolean, edited_response string"
T0 = dt.datetime(2026, 5, 1)


def _cls(intent, urgency, topic="t", summary="s"):
    return json.dumps({"intent": intent, "urgency": urgency, "topic": topic, "summary": summary})


def _pairs(spark):
    data = [(f"{i}-{u}", T0, "a@x", "body", _cls(i, u), None, None)
            for i, u in itertools.product(tk.INTENTS, tk.URGENCIES)]
    return spark.createDataFrame(data, TICKETS)


def test_all_twenty_pairs_route_and_queue(spark):
    routed = tk.triage(_pairs(spark))
    counts = {r["route"]: r["n"] for r in routed.groupBy("route").count().withColumnRenamed("count", "n").collect()}
    assert counts == {"human_review": 8, "search_documentation": 6, "bug_tracking": 3, "draft_response": 3}
    queue = tk.review_queue(routed)
    by_reason = {r["reason"]: r["n"] for r in queue.groupBy("reason").count().withColumnRenamed("count", "n").collect()}
    assert by_reason == {"triage": 8, "draft": 6}


def test_invalid_classifications_and_dedupe(spark):
    later = T0 + dt.timedelta(hours=1)
    data = [
        ("a", later, "s", "c", _cls("question", "low"), None, None),
        ("a", T0, "s", "c", _cls("bug", "low"), None, None),
        ("b", T0, "s", "c", _cls("Question", "low"), None, None),
        ("c", T0, "s", "c", json.dumps({"intent": "bug", "urgency": "low", "topic": 7, "summary": "s"}), None, None),
        ("d", T0, "s", "c", '{"intent": "bug"', None, None),
        ("e", T0, "s", "c", None, None, None),
        ("e", T0, "s", "c", _cls("feature", "high"), None, None),
    ]
    got = rows(tk.triage(spark.createDataFrame(data, TICKETS)), "email_id", "intent", "route")
    assert got == [("a", "bug", "bug_tracking"), ("b", None, None), ("c", None, None), ("d", None, None),
                   ("e", "feature", "search_documentation")]


def test_decisions_and_empty_replies(spark):
    data = [("bill", T0, "s", "c", _cls("billing", "low"), "ignored", None),
            ("cx", T0, "s", "c", _cls("complex", "low"), "my draft", None),
            ("cx2", T0, "s", "c", _cls("complex", "low"), "d2", None),
            ("q", T0, "s", "c", _cls("bug", "high"), None, None),
            ("none", T0, "s", "c", _cls("question", "low"), None, None)]
    routed = tk.triage(spark.createDataFrame(data, TICKETS))
    decisions = spark.createDataFrame([
        ("bill", T0 - dt.timedelta(hours=1), "r1", True, None),
        ("cx", T0 + dt.timedelta(hours=1), "r2", True, ""),
        ("cx", T0 + dt.timedelta(hours=2), "r1", False, None),
        ("cx2", T0, "r1", None, None), ("cx2", T0, "r1", False, None),
        ("unknown", T0, "r1", True, "x"),
    ], DECISIONS)
    got = rows(tk.apply_decisions(tk.review_queue(routed), decisions), "email_id", "outcome", "reply")
    assert got == [("bill", "send_reply", ""), ("cx", "send_reply", ""), ("cx2", "closed", None),
                   ("q", "pending", None)]
    final = rows(tk.final_outcomes(routed, decisions), "email_id", "needs_review", "outcome", "reply")
    assert ("none", False, "send_reply", "") in final


def test_context_and_prompt(spark):
    guides = spark.createDataFrame([
        ("g2", "article", "question", "t", 1, T0, "second"),
        ("g1", "article", "question", "t", 1, T0, "old"),
        ("g1", "article", "question", "t", 2, T0, "first"),
        ("p", "prompt", None, None, 1, T0, "prompt text"),
    ], "guide_name string, kind string, intent string, topic string, version int, updated_at timestamp, text string")
    data = [("q", T0, "s", "Hello", _cls("question", "low"), None, {"tier": "gold"}),
            ("b", T0, "s", "Broken", _cls("bug", "low"), None, {}),
            ("x", T0, "s", "??", None, None, None)]
    ctx = tk.attach_context(tk.triage(spark.createDataFrame(data, TICKETS)), guides)
    got = rows(ctx, "email_id", "search_results", "tier")
    assert got == [("b", ["Bug ticket BUG-b created"], "standard"), ("q", ["first", "second"], "gold"),
                   ("x", None, "standard")]
    prompts = {r["email_id"]: r["prompt"] for r in tk.draft_prompts(ctx).collect()}
    assert prompts["q"] == "Email: Hello\nIntent: question\nUrgency: low\nContext:\n- first\n- second\nCustomer tier: gold"
    assert prompts["b"] == "Email: Broken\nIntent: bug\nUrgency: low\nContext:\n- Bug ticket BUG-b created"
    assert prompts["x"] == "Email: ??\nIntent: unknown\nUrgency: medium"


def test_sender_history_counts_open_tickets_at_each_arrival(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    queued, answered = _cls("billing", "low"), _cls("question", "low")
    tickets = spark.createDataFrame([
        ("a", at(0), " Ann@x ", "c", queued, None, None), ("b", at(10), "ann@x", "c", queued, None, None), ("c", at(10), "ANN@X", "c", answered, None, None),
        ("d", at(3000), "ann@x", "c", queued, None, None), ("e", at(3001), "ann@x\t", "c", answered, None, None), ("f", at(5), "bob@x", "c", None, None, None)], TICKETS)
    # Decided at the very moment of b's arrival, before its own ticket, and after the next one.
    decisions = spark.createDataFrame([("a", at(10), "r", None, None), ("a", at(20), "r", True, None), ("b", at(5), "r", False, None), ("d", at(4000), "r", True, None)], DECISIONS)
    found = tk.sender_history(tk.triage(tickets), decisions)
    assert rows(found, "email_id", "sender", "earlier_tickets", "open_tickets", "last_received_at") == [
        ("a", "ann@x", 0, 0, None), ("b", "ann@x", 1, 0, at(0)), ("c", "ann@x", 2, 0, at(10)), ("d", "ann@x", 3, 0, at(10)),
        ("e", "ann@x", 4, 1, at(3000)), ("f", "bob@x", 0, 0, None)]


def test_compared_classifiers(spark):
    data = [("same", T0, "s", "c", _cls("bug", "low"), None, None), ("moved", T0, "s", "c", _cls("bug", "high"), None, None),
            ("lost", T0, "s", "c", _cls("billing", "low"), None, None), ("never", T0, "s", "c", None, None, None)]
    new = spark.createDataFrame([("same", "bug", "high"), ("moved", "question", "high"), ("lost", None, None)], "email_id string, intent string, urgency string")
    compared = tk.compare_classifications(tk.triage(spark.createDataFrame(data, TICKETS)), tk.route_tickets(new))
    assert rows(tk.changed_routes(compared)) == [("lost", "human_review", None), ("moved", "bug_tracking", "search_documentation")]
    assert rows(tk.route_changes(compared)) == [
        ("bug_tracking", "bug_tracking", 1, 1, 0), ("bug_tracking", "search_documentation", 1, 0, 1),
        ("human_review", None, 1, 0, 0), (None, None, 1, 0, 0)]

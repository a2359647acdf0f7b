"""Model-driven steps built on ``batch_infer``: typed outputs, routing, refinement, fan-out.

Each step calls a user-supplied model through ``batch_infer`` (executors,
retries, cleanup, stable ids) and turns its text replies into typed columns
with column expressions.  The rule-based models at the bottom are
deterministic stand-ins with the same interface, for runs without a model
endpoint; any client implementing ``Model`` replaces them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize
from rillet.functions import json as J
from rillet.functions.select import asc_nulls_last, desc_key, pick_one_per_key, with_columns_once
from rillet.operators.corpus import key_sentences
from rillet.operators.inference import RetryPolicy, batch_infer

MATH_AGENT = "math_agent"


def infer_text(df: DataFrame, model, keys: Sequence[str], request_cols: Sequence[str],
               max_concurrency: int = 10, policy: RetryPolicy | None = None) -> DataFrame:
    """``keys`` + model outcome columns (``attempts, status, error, cause, raw_response``)."""
    return batch_infer(df, model, max_concurrency, policy, tuple(keys), tuple(request_cols))


def parse_records(replies: DataFrame, reply: str, fields: dict[str, tuple[str, str]],
                  enums: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Add the ``fields`` of a JSON reply and ``valid``; all are null unless every field and enum checks out.

    ``fields`` maps columns to ``(json path, kind)`` as in ``json.extract``;
    ``enums`` restricts string fields to allowed values (exact case).  A reply that
    is cut short, wrapped in a list or followed by more text is invalid.
    """
    parsed = J.extract(replies, reply, {f"_{k}": v for k, v in fields.items()})
    ok = F.lit(True)
    for name in fields:
        ok = ok & F.col(f"_{name}").isNotNull()
    for name, allowed in (enums or {}).items():
        ok = ok & F.col(f"_{name}").isin(*allowed)
    checked = parsed.withColumn("valid", F.coalesce(ok, F.lit(False)))
    return checked.select(*replies.columns, *[F.when(F.col("valid"), F.col(f"_{n}")).alias(n) for n in fields], "valid")


def infer_structured(df: DataFrame, model, keys: Sequence[str], request_cols: Sequence[str],
                     fields: dict[str, tuple[str, str]], enums: dict[str, Sequence[str]] | None = None,
                     max_concurrency: int = 10, policy: RetryPolicy | None = None) -> DataFrame:
    """Model replies parsed as a typed record (see ``parse_records``).

    Invalid records and failed calls keep their raw reply and have all fields null.
    """
    raw = infer_text(df, model, keys, request_cols, max_concurrency, policy)
    return parse_records(raw, "raw_response", fields, enums).select(*keys, *fields, "valid", "attempts", "status", "raw_response")


def route_queries(df: DataFrame, decision_col: str = "decision", default: str = "search_agent") -> DataFrame:
    """Route to the math agent when the lower-cased decision mentions math, else to ``default``."""
    route = F.when(F.lower(F.col(decision_col)).contains("math"), F.lit(MATH_AGENT)).otherwise(F.lit(default))
    return df.withColumn("route", route)


def refine_until_accepted(topics: DataFrame, generator, grader, max_rounds: int, key: str,
                          checkpoint_dir: str, max_concurrency: int = 10) -> DataFrame:
    """Generate a draft per topic, grade it, and regenerate rejected ones from the topic and the
    latest feedback only, for at most ``max_rounds`` rounds.

    Every round is written to ``checkpoint_dir/round=<n>`` and read back, which
    cuts the lineage (a lost executor never replays earlier rounds' model
    calls) and leaves the next round only the rejected rows.
    """
    spark = topics.sparkSession
    pending = topics.select(key, "topic", F.lit(None).cast("string").alias("feedback"))
    for rnd in range(1, max_rounds + 1):
        # Written once, so the graded draft is the returned one.
        drafts = materialize(infer_text(pending, generator, [key], ["topic", "feedback"], max_concurrency).select(
            key, F.col("raw_response").alias("draft")), "drafts")
        graded = infer_structured(
            drafts.join(pending.select(key, "topic"), key), grader, [key], ["topic", "draft"],
            {"grade": ("$.grade", "string"), "feedback": ("$.feedback", "string")},
            {"grade": ("pass", "fail")}, max_concurrency)
        out = (drafts.join(graded.select(key, "grade", "feedback"), key).join(pending.select(key, "topic"), key)
               .select(key, "topic", "draft", "grade", "feedback", F.lit(rnd).alias("rounds"),
                       (F.col("grade") == "pass").alias("accepted")))
        out.write.mode("overwrite").parquet(f"{checkpoint_dir}/round={rnd}")
        done = spark.read.parquet(f"{checkpoint_dir}/round={rnd}")
        pending = done.where(~F.col("accepted") | F.col("accepted").isNull()).select(key, "topic", "feedback")
    rounds = spark.read.parquet(checkpoint_dir)
    last = rounds.groupBy(key).agg(F.max("rounds").alias("rounds"))
    return rounds.drop("round").join(last, [key, "rounds"]).select(
        key, "topic", "draft", "grade", "feedback", "rounds", F.coalesce("accepted", F.lit(False)).alias("accepted"))


def fan_out_sections(topics: DataFrame, planner, writer, key: str, max_concurrency: int = 10) -> DataFrame:
    """Plan sections per topic with ``planner`` (a JSON list of ``{name, description}``), explode
    them (one row in, many out) and write each section from its name and description alone."""
    # Written once, so names and texts come from one plan.
    plans = materialize(infer_text(topics, planner, [key], [c for c in topics.columns if c != key], max_concurrency), "section-plans")
    sections = (with_columns_once(plans, {"_sections": J.get_variant_array(J.parse(F.col("raw_response")))})
                .select(key, F.posexplode("_sections").alias("pos", "_s")))
    named = with_columns_once(sections, {"name": J.get_string(F.col("_s"), "$.name"),
                                         "description": J.get_string(F.col("_s"), "$.description")}).select(
        key, F.col("pos").cast("int"), "name", "description")
    written = infer_text(named, writer, [key, "pos"], ["name", "description"], max_concurrency).select(
        key, "pos", F.col("raw_response").alias("text"), "status")
    return named.join(written, [key, "pos"])


def replay_drafts(topics: DataFrame, replies: DataFrame, max_rounds: int, key: str = "report_id") -> DataFrame:
    """The refinement loop over stored rounds of drafting and grading.

    ``replies`` has, per ``key`` and ``given_feedback``, the ``draft`` written for it
    and the grader's ``grade`` and ``feedback``.  The first draft is the one for no
    feedback; a rejected draft is followed by the one for its feedback.  Only the
    grade ``good`` accepts: any other, a missing one too, asks for another round.
    Without feedback the topic alone is given again, so such a topic repeats its
    draft up to the round limit.  A topic ends where no reply is stored, with its
    last draft; ``rounds`` counts its drafts (0, and nulls, without any).
    """
    stored = replies.select(key, "given_feedback", "draft", "grade", F.col("feedback").alias("said")).dropDuplicates([key, "given_feedback"])
    pending, rounds = topics.select(key, F.lit("").alias("given_feedback")), []
    for number in range(1, max_rounds + 1):
        # Each round is written, so the next one joins only what was rejected.
        answered = materialize(pending.join(stored, [key, "given_feedback"]).select(
            key, "draft", "grade", F.col("said").alias("feedback"), F.lit(number).alias("rounds"),
            F.coalesce(F.col("grade") == "good", F.lit(False)).alias("accepted")), "draft-rounds")
        rounds.append(answered)
        pending = answered.where(~F.col("accepted")).select(key, F.coalesce("feedback", F.lit("")).alias("given_feedback"))
    last = pick_one_per_key(reduce(DataFrame.unionByName, rounds), [key], [F.col("rounds")], largest=True)
    return topics.join(last, key, "left").select(*topics.columns, "draft", "grade", "feedback", F.coalesce("rounds", F.lit(0)).alias("rounds"),
                                                 F.coalesce("accepted", F.lit(False)).alias("accepted"))


def plan_sections(plans: DataFrame, reply: str = "reply") -> DataFrame:
    """Add ``sections``, the ``(name, description)`` list of a planning reply, null when the plan is invalid.

    The whole reply must be a JSON object whose ``sections`` is a list of objects,
    each with a string name and a string description.
    """
    plan = with_columns_once(plans, {"_plan": J.parse(reply)})
    listed = with_columns_once(plan, {"_list": F.when(J.is_object(F.col("_plan")), J.get_variant_array(F.col("_plan"), "$.sections"))})
    section = lambda s: F.struct(J.get_string(s, "$.name").alias("name"), J.get_string(s, "$.description").alias("description"))
    typed = with_columns_once(listed, {"_sections": F.transform("_list", section)})
    complete = F.forall("_sections", lambda s: s["name"].isNotNull() & s["description"].isNotNull())
    return typed.select(*plans.columns, F.when(complete, F.col("_sections")).alias("sections"))


def write_planned_sections(planned: DataFrame, written: DataFrame, key: str = "report_id") -> DataFrame:
    """One row per planned section (``key, pos, name, description, text``), written from name and description alone.

    ``written`` holds texts by ``name`` and ``description``, whatever report they
    were written for; the latest counts, then the smallest.  A section planned
    twice appears twice, and one never written has a null text.
    """
    texts = pick_one_per_key(written, ["name", "description"], [desc_key("written_at"), *asc_nulls_last("text")], ["text"])
    sections = planned.select(key, F.posexplode("sections").alias("pos", "_s")).select(key, "pos", "_s.name", "_s.description")
    return sections.join(texts, ["name", "description"], "left").select(key, "pos", "name", "description", "text")


# ---------------------------------------------------------------- rule-based stand-in models

class _RuleModel:
    """Base for deterministic models: no client, no session to end."""

    def open(self):
        pass

    def close(self):
        pass

    def cleanup(self, request, session_id, attempt):
        pass


class KeywordRouter(_RuleModel):
    """Answers ``math`` for arithmetic questions, ``search`` otherwise."""

    ARITHMETIC = re.compile(r"\d\s*[-+*/x×÷^]\s*\d|\b(add|sum|plus|minus|multiply|times|divide|product|"
                            r"square root|percent|calculate|compute)\b", re.IGNORECASE)

    def invoke(self, request, session_id, attempt):
        text = request.get("question") or ""
        return "math" if self.ARITHMETIC.search(text) else "search"


class KeywordTicketClassifier(_RuleModel):
    """Classifies a ticket's text into intent, urgency, topic and summary as JSON.

    The topic is the most frequent term, the summary the two top sentences of the whole text.
    """

    INTENT_WORDS = (
        ("billing", ("invoice", "charge", "charged", "refund", "payment", "billing", "price")),
        ("bug", ("error", "crash", "broken", "bug", "fails", "failed", "not working")),
        ("feature", ("feature", "would like", "please add", "support for", "request")),
        ("question", ("how", "what", "where", "when", "why", "?")),
    )
    URGENCY_WORDS = (("critical", ("outage", "down", "data loss", "security")),
                     ("high", ("urgent", "asap", "immediately", "double")))

    def invoke(self, request, session_id, attempt):
        text = (request.get("email_content") or "").lower()
        intent = next((i for i, words in self.INTENT_WORDS if any(w in text for w in words)), "complex")
        urgency = next((u for u, words in self.URGENCY_WORDS if any(w in text for w in words)), "medium")
        summary, topic = key_sentences(request.get("email_content") or "", 2)
        return json.dumps({"intent": intent, "urgency": urgency, "topic": topic or "general", "summary": summary})


class RecordedPlanner(_RuleModel):
    """Plans a topic's sections as recorded with it (``planned``: list of name/description)."""

    def invoke(self, request, session_id, attempt):
        planned = request.get("planned")
        plan = [] if planned is None else [{"name": s["name"], "description": s["description"]} for s in planned]
        return json.dumps(plan)


class TemplateWriter(_RuleModel):
    """Writes a section from its name and description alone."""

    def invoke(self, request, session_id, attempt):
        return f"## {request['name']}\n\n{request['description']}"


class DetailGenerator(_RuleModel):
    """Drafts a topic; each piece of feedback adds one more sentence of detail."""

    def invoke(self, request, session_id, attempt):
        topic, feedback = request["topic"], request.get("feedback")
        extra = 0 if not feedback else int(re.search(r"(\d+)", feedback).group(1))
        body = " ".join(f"Point {i + 1} about {topic}." for i in range(extra))
        return f"{topic}. {body}".strip()


class LengthGrader(_RuleModel):
    """Passes drafts of at least ``min_words`` words; feedback says how many points to add."""

    def __init__(self, min_words: int = 12):
        self.min_words = min_words

    def invoke(self, request, session_id, attempt):
        words = len(request["draft"].split())
        if words >= self.min_words:
            return json.dumps({"grade": "pass", "feedback": "ok"})
        need = max(1, (self.min_words - 1) // 4 + 1)
        return json.dumps({"grade": "fail", "feedback": f"add {need} points of detail"})

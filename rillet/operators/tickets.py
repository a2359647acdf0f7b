"""Support ticket triage: classification check, routing, context, prompts, review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.select import asc_nulls_last, distinct_estimate, pick_one_per_key, totals_before
from rillet.functions.text import strip_unicode
from rillet.functions.timestamps import seconds_between, utc_date

# Allowed classification values (exact case, no trimming).
INTENTS = ("question", "bug", "billing", "feature", "complex")
URGENCIES = ("low", "medium", "high", "critical")

HUMAN_REVIEW, SEARCH_DOCS, BUG_TRACKING, DRAFT = (
    "human_review", "search_documentation", "bug_tracking", "draft_response")
SEND_REPLY, CLOSED, PENDING = "send_reply", "closed", "pending"
DEFAULT_TIER = "standard"

TICKET_KEY = "email_id"


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One ticket per ``email_id``: earliest ``received_at``, then smallest classification (null last)."""
    return pick_one_per_key(tickets, [TICKET_KEY],
                            [F.col("received_at"), *asc_nulls_last("classification")])


def parse_classification(tickets: DataFrame) -> DataFrame:
    """Add ``intent, urgency, topic, summary, valid``; all four null unless the whole record is valid."""
    raw = J.extract(tickets, "classification", {
        "_intent": ("$.intent", "string"), "_urgency": ("$.urgency", "string"),
        "_topic": ("$.topic", "string"), "_summary": ("$.summary", "string"),
    })
    valid = F.coalesce(F.col("_intent").isin(*INTENTS) & F.col("_urgency").isin(*URGENCIES)
                       & F.col("_topic").isNotNull() & F.col("_summary").isNotNull(), F.lit(False))
    checked = raw.withColumn("valid", valid)
    return checked.select(*tickets.columns,
                          *[F.when(F.col("valid"), F.col(f"_{c}")).alias(c)
                            for c in ("intent", "urgency", "topic", "summary")], "valid")


def route_tickets(classified: DataFrame) -> DataFrame:
    """Add ``route``, first match: billing or critical -> review; question/feature -> docs;
    bug -> bug tracking; complex -> drafting; invalid -> null."""
    intent, urgency = F.col("intent"), F.col("urgency")
    route = (F.when((intent == "billing") | (urgency == "critical"), F.lit(HUMAN_REVIEW))
             .when(intent.isin("question", "feature"), F.lit(SEARCH_DOCS))
             .when(intent == "bug", F.lit(BUG_TRACKING))
             .when(intent == "complex", F.lit(DRAFT)))
    return classified.withColumn("route", route)


def triage(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with their checked classification and route."""
    return route_tickets(parse_classification(distinct_tickets(tickets)))


def latest_articles(guides: DataFrame) -> DataFrame:
    """Help-article texts per (intent, topic): each guide at its highest version, by guide name."""
    articles = guides.where(F.col("kind") == "article")
    current = pick_one_per_key(articles, ["guide_name"], [-F.col("version"), -F.unix_micros("updated_at")],
                               ["intent", "topic", "text"])
    return (current.groupBy("intent", "topic")
            .agg(F.sort_array(F.collect_list(F.struct("guide_name", "text"))).alias("_a"))
            .select("intent", "topic", F.transform("_a", lambda a: a["text"]).alias("articles")))


def attach_context(routed: DataFrame, guides: DataFrame) -> DataFrame:
    """Add ``search_results`` (articles, or the bug reference) and the customer ``tier``.

    Few (intent, topic) keys carry many tickets: adaptive execution broadcasts the
    articles if they turn out small, and splits the hot keys otherwise.
    """
    arts = latest_articles(guides)
    joined = routed.join(arts, ["intent", "topic"], "left")
    results = (F.when(F.col("route") == SEARCH_DOCS, F.coalesce("articles", F.array().cast("array<string>")))
               .when(F.col("route") == BUG_TRACKING,
                     F.array(F.concat(F.lit("Bug ticket BUG-"), F.col(TICKET_KEY), F.lit(" created")))))
    tier = F.coalesce(F.try_element_at("customer_history", F.lit("tier")), F.lit(DEFAULT_TIER))
    return joined.withColumn("search_results", results).withColumn("tier", tier).drop("articles")


def is_drafted(route_col: str = "route"):
    """Tickets not sent straight to review are drafted (a null route included)."""
    return F.col(route_col).isNull() | (F.col(route_col) != HUMAN_REVIEW)


def draft_prompts(context: DataFrame) -> DataFrame:
    """Reply-drafting prompt of each drafted ticket; optional sections are left out when empty."""
    bullets = F.array_join(F.transform("search_results", lambda t: F.concat(F.lit("- "), t)), "\n")
    history = F.col("customer_history")
    prompt = F.concat_ws(
        "\n",
        F.concat(F.lit("Email: "), F.col("email_content")),
        F.concat(F.lit("Intent: "), F.coalesce("intent", F.lit("unknown"))),
        F.concat(F.lit("Urgency: "), F.coalesce("urgency", F.lit("medium"))),
        F.when(F.size("search_results") > 0, F.concat(F.lit("Context:\n"), bullets)),
        F.when(history.isNotNull() & (F.size(history) > 0), F.concat(F.lit("Customer tier: "), F.col("tier"))),
    )
    return context.where(is_drafted()).select(TICKET_KEY, prompt.alias("prompt"))


def is_queued():
    """Tickets that need a decision: routed to review, or drafted and urgent or complex."""
    return (F.col("route") == HUMAN_REVIEW) | (is_drafted() & (F.col("urgency").isin("high", "critical") | (F.col("intent") == "complex")))


def queued_draft():
    """The draft under review: none (empty) for a ticket routed straight to it."""
    return F.when(F.col("route") == HUMAN_REVIEW, F.lit("")).otherwise(F.coalesce("draft_response", F.lit("")))


def review_queue(routed: DataFrame) -> DataFrame:
    """Tickets needing a decision: review-routed ones (reason ``triage``, empty draft) and drafted
    ones that are urgent or complex (reason ``draft``, the stored draft or empty)."""
    return (routed.where(is_queued())
            .select(TICKET_KEY, "sender_email", queued_draft().alias("draft"), "urgency", "intent",
                    F.when(F.col("route") == HUMAN_REVIEW, F.lit("triage")).otherwise(F.lit("draft")).alias("reason"),
                    "received_at"))


def first_decisions(decisions: DataFrame) -> DataFrame:
    """Earliest decision per ticket (ties: reviewer, then approved true, false, null)."""
    approved_rank = F.when(F.col("approved"), 0).when(~F.col("approved"), 1).otherwise(2)
    return pick_one_per_key(decisions, [TICKET_KEY], [F.col("decided_at"), F.col("reviewer"), approved_rank],
                            ["decided_at", "reviewer", "approved", "edited_response"])


def apply_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Outcome per queued ticket: approved -> send the edit (even empty) or the draft; rejected or
    undecided-approval -> closed; no decision -> pending.  Unknown tickets' decisions are ignored."""
    joined = queue.join(first_decisions(decisions), TICKET_KEY, "left")
    decided = F.col("reviewer").isNotNull()
    outcome = (F.when(~decided, F.lit(PENDING)).when(F.col("approved"), F.lit(SEND_REPLY))
               .otherwise(F.lit(CLOSED)))
    reply = F.when(decided & F.col("approved"), F.coalesce("edited_response", "draft"))
    return joined.select(TICKET_KEY, outcome.alias("outcome"), reply.alias("reply"), "decided_at")


def final_outcomes(routed: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every ticket's route, whether it needed review, its outcome and the reply to send."""
    queue = review_queue(routed)
    applied = apply_decisions(queue, decisions).withColumn("needs_review", F.lit(True))
    joined = routed.select(TICKET_KEY, "route", "draft_response").join(applied, TICKET_KEY, "left")
    queued = F.coalesce("needs_review", F.lit(False))
    return joined.select(
        TICKET_KEY, "route", queued.alias("needs_review"),
        F.when(queued, F.col("outcome")).otherwise(F.lit(SEND_REPLY)).alias("outcome"),
        F.when(queued, F.col("reply")).otherwise(F.coalesce("draft_response", F.lit(""))).alias("reply"))


def route_summary(routed: DataFrame) -> DataFrame:
    return routed.groupBy("route", "urgency").agg(F.count(F.lit(1)).alias("tickets"))


def review_turnaround(routed: DataFrame, decisions: DataFrame) -> DataFrame:
    """Minutes from a queued ticket's arrival to its earliest decision (negative when earlier)."""
    first = decisions.groupBy(TICKET_KEY).agg(F.min("decided_at").alias("decided_at"))
    return (review_queue(routed).join(first, TICKET_KEY)
            .select(TICKET_KEY, "received_at", "decided_at",
                    (seconds_between("received_at", "decided_at") / 60.0).alias("minutes")))


def sender_history(routed: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per ticket its sender's earlier tickets, how many of them were still open, and when the last one came.

    Tickets and decisions of a sender are swept in time order: a queued ticket
    opens on arrival and closes with its first decision.  A decision at the very
    moment of a later ticket counts as made before it, and one that precedes its own
    ticket leaves it closed from the start.
    """
    queued = review_queue(routed).select(TICKET_KEY, F.lit(1).alias("queued"))
    first = decisions.groupBy(TICKET_KEY).agg(F.min("decided_at").alias("decided_at"))
    known = (routed.select(TICKET_KEY, F.lower(strip_unicode("sender_email")).alias("sender"), "received_at")
             .join(queued, TICKET_KEY, "left").join(first, TICKET_KEY, "left"))
    opens = F.when(F.col("queued").isNotNull() & (F.col("decided_at").isNull() | (F.col("decided_at") > F.col("received_at"))), 1).otherwise(0)
    closing = F.struct(F.col("decided_at").alias("at"), F.lit(0).alias("arrived"), F.lit(-1).alias("change"))
    arrival = F.struct(F.col("received_at").alias("at"), F.lit(1).alias("arrived"), opens.alias("change"))
    moments = F.array_compact(F.array(arrival, F.when((opens == 1) & F.col("decided_at").isNotNull(), closing)))
    sweep = known.select(TICKET_KEY, "sender", F.inline(moments))
    day = F.floor(F.unix_micros("at") / 86_400_000_000)
    swept = totals_before(sweep, "sender", day, [F.col("at"), F.col("arrived"), F.col(TICKET_KEY)],
                          {"earlier_tickets": F.col("arrived"), "open_tickets": F.col("change")},
                          {"last_received_at": F.when(F.col("arrived") == 1, F.col("at"))})
    return swept.where(F.col("arrived") == 1).select(TICKET_KEY, "sender", "earlier_tickets", "open_tickets", "last_received_at")


def compare_classifications(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each ticket of ``old`` with both routes, and whether two valid classifications agree in intent and in urgency.

    Both sides hold a row per ticket as ``route_tickets`` leaves it; a ticket that
    ``new`` lacks has no new route.
    """
    renamed = new.select(TICKET_KEY, *[F.col(c).alias(f"new_{c}") for c in ("route", "intent", "urgency")])
    agree = {f"same_{c}": F.coalesce(F.col(c) == F.col(f"new_{c}"), F.lit(False)) for c in ("intent", "urgency")}
    return old.join(renamed, TICKET_KEY, "left").select(
        TICKET_KEY, F.col("route").alias("old_route"), "new_route", *[same.alias(name) for name, same in agree.items()])


def changed_routes(compared: DataFrame) -> DataFrame:
    """Tickets that take another route under the new classification."""
    return compared.where(~F.col("old_route").eqNullSafe(F.col("new_route"))).select(TICKET_KEY, "old_route", "new_route")


def route_changes(compared: DataFrame) -> DataFrame:
    """Tickets per pair of old and new route, and how many of them agree in intent and in urgency."""
    return compared.groupBy("old_route", "new_route").agg(
        F.count(F.lit(1)).alias("tickets"), *[F.count_if(c).alias(c) for c in ("same_intent", "same_urgency")])


def approx_daily_senders(tickets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct senders (trimmed, lower-cased) per UTC day of arrival."""
    sender = F.lower(strip_unicode("sender_email"))
    return (tickets.groupBy(utc_date("received_at").alias("received_date"))
            .agg(distinct_estimate(sender, lg_config_k).alias("senders_estimate")))

"""Conversation tables: cleaning, histories, tool calls and per-conversation support state.

Messages are keyed by (conv_id, turn); ``turn`` gives the order whatever the
storage order.  Per-conversation facts that only need "the latest value so
far" at the end are grouped aggregates (``max_by`` over (turn, pos)), which
combine map-side; only outputs defined per turn use running windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.select import pick_one_per_key, running_last, with_columns_once
from rillet.functions.text import strip_unicode
from rillet.functions.timestamps import seconds_between

EXIT_WORDS = ("exit", "quit", "bye")

# Tool names that record state or fetch instructions; they produce no evaluation row.
SILENT_TOOLS = ("record_warranty_status", "record_issue_type", "fetch_search_instructions")
INVALID_CALLS = "Invalid tool calls"
INVALID_ARGS = "Invalid arguments"

# Support flow steps: the tools offered at each step and the state it requires, in check order.
STEP_CONFIG = (
    ("warranty_collector", ["record_warranty_status"], []),
    ("issue_classifier", ["record_issue_type"], ["warranty_status"]),
    ("resolution_specialist", ["provide_solution", "escalate_to_human"], ["warranty_status", "issue_type"]),
)
WARRANTY_VALUES = ("in_warranty", "out_of_warranty")
ISSUE_VALUES = ("hardware", "software")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, turn); rows sharing that key are copies."""
    return messages.dropDuplicates(["conv_id", "turn"])


def clean_conversations(messages: DataFrame) -> DataFrame:
    """Strip user text, drop blank user turns, and cut each conversation at its first exit word.

    The cut point is a grouped ``min`` per conversation joined back, so a very
    long conversation never has to be sorted in one task.
    """
    is_user = F.col("role") == "user"
    stripped = (distinct_messages(messages)
                .withColumn("content", F.when(is_user, strip_unicode("content")).otherwise(F.col("content"))))
    kept = stripped.where(~is_user | (F.col("content").isNotNull() & (F.col("content") != "")))
    # Repeated rows cannot move the first exit, so the cut is found from the raw rows
    # (one partial aggregate) instead of a second pass over the de-duplicated ones.
    exits = (messages.where(is_user & F.lower(strip_unicode("content")).isin(*EXIT_WORDS))
             .groupBy("conv_id").agg(F.min("turn").alias("_cut")))
    return (kept.join(exits, "conv_id", "left")
            .where(F.col("_cut").isNull() | (F.col("turn") < F.col("_cut"))).drop("_cut"))


def build_histories(messages: DataFrame) -> DataFrame:
    """One ordered ``messages`` list per conversation (user, assistant with text, tool as user)."""
    cleaned = clean_conversations(messages)
    role = F.when(F.col("role") == "tool", F.lit("user")).otherwise(F.col("role"))
    stored = cleaned.where(F.col("role").isin("user", "assistant", "tool") & F.col("content").isNotNull())
    hist = (stored.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), "content"))).alias("_m")))
    convs = messages.select("conv_id").distinct()
    msgs = F.coalesce(F.transform("_m", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))),
                      F.array().cast("array<struct<role:string,content:string>>"))
    return (convs.join(hist, "conv_id", "left")
            .select("conv_id", msgs.alias("messages"))
            .withColumn("n_messages", F.size("messages")))


def attach_latest_user_message(messages: DataFrame) -> DataFrame:
    """For each assistant turn with tool calls, the latest earlier non-blank user turn (an as-of lookup).

    The running "last user message" is computed in blocks of turns, so a very
    long conversation is spread over many tasks.
    """
    msgs = distinct_messages(messages)
    usable = (F.col("role") == "user") & F.col("content").isNotNull() & (strip_unicode("content") != "")
    marked = msgs.select("conv_id", "turn", "role", "tool_calls", "content")
    prev = running_last(marked, "conv_id", "turn",
                        {"_prev": F.when(usable, F.struct(F.col("turn").alias("t"), F.col("content").alias("c")))},
                        include_current=False)
    return (prev.where((F.col("role") == "assistant") & F.col("tool_calls").isNotNull())
            .select("conv_id", "turn", F.col("_prev.t").alias("user_turn"), F.col("_prev.c").alias("user_content")))


def explode_tool_calls(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per logged call: ``conv_id, turn, pos, call_id, name, args`` (variant), ``parsed``.

    Unparsable ``tool_calls`` give one row at pos 0 with ``parsed = false``.
    """
    msgs = (distinct_messages(messages) if dedupe else messages).where(F.col("tool_calls").isNotNull())
    arr = with_columns_once(msgs.select("conv_id", "turn", "tool_calls"),
                            {"_calls": J.get_variant_array(J.parse(F.col("tool_calls")))})
    # One pass for both cases: unparsable text becomes a one-element placeholder list.
    listed = F.when(F.col("_calls").isNull(), F.array(F.lit(None).cast("variant"))).otherwise(F.col("_calls"))
    calls = arr.select("conv_id", "turn", F.col("_calls").isNotNull().alias("parsed"),
                       F.posexplode(listed).alias("pos", "_c"))
    return with_columns_once(calls, {
        "call_id": J.get_string(F.col("_c"), "$.id"),
        "name": J.get_string(F.col("_c"), "$.name"),
        "args": F.try_variant_get(F.col("_c"), "$.args", "variant"),
    }).select("conv_id", "turn", F.col("pos").cast("int"), "call_id", "name", "args", "parsed")


def evaluate_tool_calls(messages: DataFrame) -> DataFrame:
    """Evaluate arithmetic, calendar and e-mail calls; one result or error per call."""
    calls = explode_tool_calls(messages).where(~F.col("name").isin(*SILENT_TOOLS) | F.col("name").isNull())
    a = F.col("args")
    typed = with_columns_once(calls, {
        "_a": J.get_whole_number(a, "$.a"), "_b": J.get_whole_number(a, "$.b"),
        "_title": J.get_string(a, "$.title"), "_start": J.get_string(a, "$.start_time"),
        "_end": J.get_string(a, "$.end_time"), "_attendees": J.get_variant_array(a, "$.attendees"),
        "_to": J.get_variant_array(a, "$.to"), "_subject": J.get_string(a, "$.subject"),
    })
    name = F.col("name")
    arith = name.isin("add", "multiply", "divide")
    ints_ok = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    x, y = F.col("_a").cast("double"), F.col("_b").cast("double")
    number = (F.when(name == "add", x + y).when(name == "multiply", x * y)
              .when((name == "divide") & (F.col("_b") != 0), x / y))
    to_ok = F.forall("_to", lambda e: F.schema_of_variant(e) == "STRING")
    to_text = F.array_join(F.transform("_to", lambda e: F.try_variant_get(e, "$", "string")), ", ")
    cal_ok = (F.col("_title").isNotNull() & F.col("_start").isNotNull() & F.col("_end").isNotNull()
              & F.col("_attendees").isNotNull())
    mail_ok = F.col("_to").isNotNull() & F.coalesce(to_ok, F.lit(False)) & F.col("_subject").isNotNull()
    cal_text = F.concat(F.lit("Event created: "), F.col("_title"), F.lit(" from "), F.col("_start"), F.lit(" to "),
                        F.col("_end"), F.lit(" with "), F.size("_attendees").cast("string"), F.lit(" attendees"))
    mail_text = F.concat(F.lit("Email sent to "), to_text, F.lit(" - Subject: "), F.col("_subject"))
    error = (F.when(~F.col("parsed"), F.lit(INVALID_CALLS))
             .when(arith & ~ints_ok, F.lit(INVALID_ARGS))
             .when((name == "divide") & (F.col("_b") == 0), F.lit("division by zero"))
             .when(arith, F.lit(None))
             .when((name == "create_calendar_event") & ~cal_ok, F.lit(INVALID_ARGS))
             .when((name == "send_email") & ~mail_ok, F.lit(INVALID_ARGS))
             .when(name.isin("create_calendar_event", "send_email"), F.lit(None))
             .otherwise(F.concat(F.lit("Unknown tool: "), F.coalesce(name, F.lit("None")))))
    return typed.select(
        "conv_id", "turn", "pos", "call_id", "name",
        F.when(arith & error.isNull(), number).alias("number"),
        F.when(error.isNull() & (name == "create_calendar_event"), cal_text)
        .when(error.isNull() & (name == "send_email"), mail_text).alias("text"),
        error.alias("error"))


def tool_error_rates(evaluated: DataFrame) -> DataFrame:
    """Calls, errors and error rate per tool name (null name included)."""
    return (evaluated.groupBy("name")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("error").isNotNull()).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("calls")))


def record_calls(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid state-recording calls: ``conv_id, turn, pos, field`` (warranty or issue) and ``value``.

    Repeated rows only repeat calls, which the "latest so far" folds ignore, so
    streams may skip the de-duplication (and its state).
    """
    calls = explode_tool_calls(messages, dedupe).where(F.col("parsed"))
    with_vals = with_columns_once(calls, {"_status": J.get_string(F.col("args"), "$.status"),
                                          "_issue": J.get_string(F.col("args"), "$.issue_type")})
    field = (F.when((F.col("name") == "record_warranty_status") & F.col("_status").isin(*WARRANTY_VALUES),
                    F.lit("warranty"))
             .when((F.col("name") == "record_issue_type") & F.col("_issue").isin(*ISSUE_VALUES), F.lit("issue")))
    value = F.when(field == "warranty", F.col("_status")).otherwise(F.col("_issue"))
    return (with_vals.select("conv_id", "turn", "pos", field.alias("field"), value.alias("value"))
            .where(F.col("field").isNotNull()))


def _step(kind_col):
    return (F.when(kind_col == "warranty", F.lit("issue_classifier"))
            .when(kind_col == "issue", F.lit("resolution_specialist"))
            .otherwise(F.lit("warranty_collector")))


def fold_support_state(messages: DataFrame) -> DataFrame:
    """State after every turn of each conversation that has a valid record call."""
    rec = record_calls(messages)
    order = F.struct("turn", "pos")
    per_turn = rec.groupBy("conv_id", "turn").agg(
        F.max_by(F.when(F.col("field") == "warranty", F.col("value")),
                 F.when(F.col("field") == "warranty", order)).alias("_w"),
        F.max_by(F.when(F.col("field") == "issue", F.col("value")),
                 F.when(F.col("field") == "issue", order)).alias("_i"),
        F.max_by("field", F.col("pos")).alias("_k"))
    convs = rec.select("conv_id").distinct()
    turns = (distinct_messages(messages).select("conv_id", "turn")
             .join(convs, "conv_id", "left_semi")
             .join(per_turn, ["conv_id", "turn"], "left"))
    state = running_last(turns, "conv_id", "turn", {"warranty_status": F.col("_w"), "issue_type": F.col("_i"),
                                                    "_kind": F.col("_k")})
    return state.select("conv_id", "turn", "warranty_status", "issue_type", _step(F.col("_kind")).alias("current_step"))


def final_support_state(records: DataFrame) -> DataFrame:
    """State after the last turn per conversation, from valid record calls (works on streams too)."""
    order = F.struct("turn", "pos")
    return records.groupBy("conv_id").agg(
        F.max_by(F.when(F.col("field") == "warranty", F.col("value")),
                 F.when(F.col("field") == "warranty", order)).alias("warranty_status"),
        F.max_by(F.when(F.col("field") == "issue", F.col("value")),
                 F.when(F.col("field") == "issue", order)).alias("issue_type"),
        F.max_by("field", order).alias("_last_kind"),
        F.max("turn").alias("last_turn"),
    ).select("conv_id", "warranty_status", "issue_type", _step(F.col("_last_kind")).alias("current_step"),
             "last_turn")


def attach_step_config(state: DataFrame) -> DataFrame:
    """Tools of each conversation's current step and the error for the first missing required field."""
    spark = state.sparkSession
    config = spark.createDataFrame([(s, t, r) for s, t, r in STEP_CONFIG],
                                   "current_step string, tools array<string>, requires array<string>")
    # Three configured steps: a broadcast with a fixed size.
    joined = state.join(F.broadcast(config), "current_step", "left")
    value_of = lambda f: F.when(f == "warranty_status", F.col("warranty_status")).when(
        f == "issue_type", F.col("issue_type"))
    missing = F.get(F.filter("requires", lambda f: value_of(f).isNull()), 0)
    error = F.when(missing.isNotNull(),
                   F.concat(missing, F.lit(" must be set before reaching "), F.col("current_step")))
    return joined.select("conv_id", "current_step", "tools", error.alias("error"))


def resolve_support_action(state: DataFrame) -> DataFrame:
    """Resolution for conversations at the resolution step."""
    issue, warranty = F.col("issue_type"), F.col("warranty_status")
    action = (F.when(issue == "software", F.lit("troubleshooting"))
              .when((issue == "hardware") & (warranty == "in_warranty"), F.lit("warranty_repair"))
              .when((issue == "hardware") & (warranty == "out_of_warranty"), F.lit("escalate")))
    return (state.where(F.col("current_step") == "resolution_specialist")
            .select("conv_id", "issue_type", "warranty_status", action.alias("action")))


def stream_text(raw: Column) -> Column:
    """Text of a captured response stream: its ``data: "<chunk>"`` lines decoded and joined; null for null."""
    chunks = F.transform(F.split(raw, "\n", -1), lambda l: F.when(l.startswith("data:"), J.get_string(J.parse(F.substring(l, 6, 1 << 30)), "$")))
    return F.array_join(chunks, "")


def question_answers(routed: DataFrame, messages: DataFrame) -> DataFrame:
    """What became of each question: the answer, the tools called on the way and the seconds until then.

    ``routed`` has ``conv_id, turn, question, route``.  A question's span runs to
    the next user turn, blank ones included.  The answer is the last assistant text
    in it that is not empty, sent in one piece or as a stream.
    """
    msgs = distinct_messages(messages).select("conv_id", "turn", "role", "content", "stream_raw", "tool_calls", "sent_at")
    asked = running_last(msgs, "conv_id", "turn", {"_asked": F.when(F.col("role") == "user", F.struct("turn", "sent_at"))})
    said = with_columns_once(asked.where((F.col("role") == "assistant") & F.col("_asked").isNotNull()), {
        "_text": F.coalesce("content", F.when(F.col("stream_raw").isNotNull(), stream_text(F.col("stream_raw")))),
        "_tools": F.array_compact(F.transform(J.get_variant_array(J.parse("tool_calls")), lambda c: J.get_string(c, "$.name")))})
    answer = F.struct(F.col("_text").alias("answer"), seconds_between("_asked.sent_at", "sent_at").alias("seconds"))
    spans = said.groupBy("conv_id", F.col("_asked.turn").alias("turn")).agg(
        F.max_by(answer, F.when(F.col("_text") != "", F.col("turn"))).alias("_a"),
        F.sort_array(F.collect_list(F.when(F.size("_tools") > 0, F.struct("turn", "_tools")))).alias("_t"))
    tools = F.flatten(F.transform("_t", lambda t: t["_tools"]))
    return routed.join(spans, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "question", "route", "_a.answer", F.coalesce(tools, F.array().cast("array<string>")).alias("tools"), "_a.seconds")


def reassemble_streamed_responses(messages: DataFrame) -> DataFrame:
    """Full text of captured response streams: decoded ``data: "<chunk>"`` lines in order."""
    msgs = distinct_messages(messages).where(F.col("stream_raw").isNotNull())
    return msgs.select("conv_id", "turn", stream_text(F.col("stream_raw")).alias("text"))


def attach_instructions(messages: DataFrame, guides: DataFrame) -> DataFrame:
    """Resolve instruction-fetch calls to the current text of the named prompt, or an error."""
    calls = explode_tool_calls(messages).where(F.col("name") == "fetch_search_instructions")
    named = with_columns_once(calls, {"prompt_name": J.get_string(F.col("args"), "$.prompt_name")})
    prompts = pick_one_per_key(guides.where(F.col("kind") == "prompt"), ["guide_name"],
                               [-F.col("version"), -F.unix_micros("updated_at")], ["text"])
    joined = named.join(prompts.withColumnRenamed("guide_name", "prompt_name"), "prompt_name", "left")
    error = (F.when(F.col("prompt_name").isNull(), F.lit(INVALID_ARGS))
             .when(F.col("text").isNull(), F.concat(F.lit("Unknown prompt: "), F.col("prompt_name"))))
    return joined.select("conv_id", "turn", "pos", "prompt_name", "text", error.alias("error"))

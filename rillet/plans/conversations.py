"""Conversation jobs over ``chat_messages`` (and ``guides`` for instruction prompts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import conversations as cv
from rillet.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def clean_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed user text, blank user turns dropped, conversations cut at the first exit word."""
    return cv.clean_conversations(_messages(spark, data_dir)).select("conv_id", "turn", "role", "content")


def build_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered message history per conversation."""
    return cv.build_histories(_messages(spark, data_dir))


def attach_latest_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tool-calling assistant turn with the latest earlier user message."""
    return cv.attach_latest_user_message(_messages(spark, data_dir))


def evaluate_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result or error per logged tool call."""
    return cv.evaluate_tool_calls(_messages(spark, data_dir))


def tool_call_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, errors and error rate per tool name."""
    return cv.tool_error_rates(cv.evaluate_tool_calls(_messages(spark, data_dir)))


def fold_support_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support state after every turn."""
    return cv.fold_support_state(_messages(spark, data_dir))


def _final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cv.final_support_state(cv.record_calls(_messages(spark, data_dir)))


def attach_step_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tools and missing-field error of each conversation's current step."""
    return cv.attach_step_config(_final_state(spark, data_dir))


def resolve_support_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution for conversations that reached the resolution step."""
    return cv.resolve_support_action(_final_state(spark, data_dir))


def reassemble_streamed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full text of captured streamed responses."""
    return cv.reassemble_streamed_responses(_messages(spark, data_dir))


def attach_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruction-fetch calls resolved to prompt text."""
    return cv.attach_instructions(_messages(spark, data_dir), read_table(spark, data_dir, "guides"))


# DuckDB SQL stating the same results.  The white-space class lists the Unicode White_Space characters.
_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CLEAN_CONVERSATIONS_SQL = rf"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages),
s AS (SELECT conv_id, turn, role,
        CASE WHEN role = 'user' THEN regexp_replace(content, '^{_WS}+|{_WS}+$', '', 'g') ELSE content END AS content
      FROM m),
k AS (SELECT * FROM s WHERE role <> 'user' OR (content IS NOT NULL AND content <> '')),
cut AS (SELECT conv_id, min(turn) AS t FROM k WHERE role = 'user' AND lower(content) IN ('exit', 'quit', 'bye')
        GROUP BY conv_id)
SELECT k.conv_id, k.turn, k.role, k.content FROM k LEFT JOIN cut USING (conv_id) WHERE cut.t IS NULL OR k.turn < cut.t
"""

# Valid record calls, one row per call, in DuckDB SQL.
_RECORD_CALLS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn,
             CASE WHEN json_valid(tool_calls) THEN tool_calls END AS tc FROM chat_messages),
c AS (SELECT conv_id, turn, u.i - 1 AS pos, u.c AS c FROM m,
        LATERAL (SELECT unnest(CAST(tc AS JSON[])) AS c, generate_subscripts(CAST(tc AS JSON[]), 1) AS i) u
      WHERE json_type(tc) = 'ARRAY'),
k AS (SELECT conv_id, turn, pos, json_extract_string(c, '$.name') AS name,
        CASE WHEN json_type(c, '$.args.status') = 'VARCHAR' THEN json_extract_string(c, '$.args.status') END AS st,
        CASE WHEN json_type(c, '$.args.issue_type') = 'VARCHAR' THEN json_extract_string(c, '$.args.issue_type') END
          AS it
      FROM c WHERE json_type(c, '$.name') = 'VARCHAR')
SELECT conv_id, turn, pos,
  CASE WHEN name = 'record_warranty_status' AND st IN ('in_warranty', 'out_of_warranty') THEN 'warranty'
       WHEN name = 'record_issue_type' AND it IN ('hardware', 'software') THEN 'issue' END AS field,
  CASE WHEN name = 'record_warranty_status' THEN st ELSE it END AS value
FROM k
WHERE (name = 'record_warranty_status' AND st IN ('in_warranty', 'out_of_warranty'))
   OR (name = 'record_issue_type' AND it IN ('hardware', 'software'))
"""

_FINAL_STATE_SQL = f"""
WITH r AS ({_RECORD_CALLS_SQL})
SELECT conv_id,
  arg_max(value, turn * 100000 + pos) FILTER (WHERE field = 'warranty') AS warranty_status,
  arg_max(value, turn * 100000 + pos) FILTER (WHERE field = 'issue') AS issue_type,
  CASE arg_max(field, turn * 100000 + pos) WHEN 'warranty' THEN 'issue_classifier'
       WHEN 'issue' THEN 'resolution_specialist' END AS current_step,
  max(turn) AS last_turn
FROM r GROUP BY conv_id
"""

RESOLVE_SUPPORT_ACTION_SQL = f"""
SELECT conv_id, issue_type, warranty_status,
  CASE WHEN issue_type = 'software' THEN 'troubleshooting'
       WHEN issue_type = 'hardware' AND warranty_status = 'in_warranty' THEN 'warranty_repair'
       WHEN issue_type = 'hardware' AND warranty_status = 'out_of_warranty' THEN 'escalate' END AS action
FROM ({_FINAL_STATE_SQL}) WHERE current_step = 'resolution_specialist'
"""

ATTACH_STEP_CONFIG_SQL = f"""
SELECT conv_id, current_step,
  CASE current_step WHEN 'issue_classifier' THEN ['record_issue_type']
       ELSE ['provide_solution', 'escalate_to_human'] END AS tools,
  CASE WHEN warranty_status IS NULL THEN 'warranty_status must be set before reaching ' || current_step
       WHEN current_step = 'resolution_specialist' AND issue_type IS NULL
         THEN 'issue_type must be set before reaching ' || current_step END AS error
FROM ({_FINAL_STATE_SQL})
"""

FOLD_SUPPORT_STATE_SQL = f"""
WITH r AS ({_RECORD_CALLS_SQL}),
pt AS (SELECT conv_id, turn,
         arg_max(value, pos) FILTER (WHERE field = 'warranty') AS w,
         arg_max(value, pos) FILTER (WHERE field = 'issue') AS i, arg_max(field, pos) AS k
       FROM r GROUP BY ALL),
t AS (SELECT DISTINCT conv_id, turn FROM chat_messages WHERE conv_id IN (SELECT conv_id FROM r)),
j AS (SELECT t.conv_id, t.turn, pt.w, pt.i, pt.k FROM t LEFT JOIN pt USING (conv_id, turn))
SELECT conv_id, turn,
  last_value(w IGNORE NULLS) OVER win AS warranty_status, last_value(i IGNORE NULLS) OVER win AS issue_type,
  CASE last_value(k IGNORE NULLS) OVER win WHEN 'warranty' THEN 'issue_classifier'
       WHEN 'issue' THEN 'resolution_specialist' ELSE 'warranty_collector' END AS current_step
FROM j WINDOW win AS (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ATTACH_LATEST_USER_MESSAGE_SQL = rf"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages),
u AS (SELECT *, CASE WHEN role = 'user' AND content IS NOT NULL
                      AND regexp_replace(content, '^{_WS}+|{_WS}+$', '', 'g') <> '' THEN turn END AS ut FROM m),
w AS (SELECT *, max(ut) OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS user_turn FROM u)
SELECT w.conv_id, w.turn, w.user_turn, m2.content AS user_content
FROM w LEFT JOIN m m2 ON m2.conv_id = w.conv_id AND m2.turn = w.user_turn
WHERE w.role = 'assistant' AND w.tool_calls IS NOT NULL
"""

BUILD_HISTORIES_SQL = f"""
WITH c AS ({CLEAN_CONVERSATIONS_SQL}),
s AS (SELECT conv_id, turn, CASE WHEN role = 'tool' THEN 'user' ELSE role END AS role, content FROM c
      WHERE role IN ('user', 'assistant', 'tool') AND content IS NOT NULL),
h AS (SELECT conv_id, list({{'role': role, 'content': content}} ORDER BY turn) AS messages FROM s GROUP BY conv_id)
SELECT a.conv_id, coalesce(h.messages, []) AS messages, CAST(len(coalesce(h.messages, [])) AS INT) AS n_messages
FROM (SELECT DISTINCT conv_id FROM chat_messages) a LEFT JOIN h USING (conv_id)
"""

SUPPORT_STATE_STREAM_SQL = f"""
SELECT conv_id, warranty_status, issue_type, current_step, last_turn FROM ({_FINAL_STATE_SQL})
"""

# Tool calls exploded one row per call; unparsable lists give one placeholder row.
_TOOL_CALLS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, tool_calls,
             CASE WHEN json_valid(tool_calls) THEN tool_calls END AS tc FROM chat_messages
           WHERE tool_calls IS NOT NULL),
ok AS (SELECT conv_id, turn, u.i - 1 AS pos, u.c AS c FROM m,
         LATERAL (SELECT unnest(CAST(tc AS JSON[])) AS c, generate_subscripts(CAST(tc AS JSON[]), 1) AS i) u
       WHERE json_type(tc) = 'ARRAY')
SELECT conv_id, turn, CAST(pos AS INT) AS pos, true AS parsed,
  CASE WHEN json_type(c, '$.id') = 'VARCHAR' THEN json_extract_string(c, '$.id') END AS call_id,
  CASE WHEN json_type(c, '$.name') = 'VARCHAR' THEN json_extract_string(c, '$.name') END AS name,
  json_extract(c, '$.args') AS args
FROM ok
UNION ALL
SELECT conv_id, turn, 0, false, NULL, NULL, NULL FROM m WHERE tc IS NULL OR json_type(tc) <> 'ARRAY'
"""

EVALUATE_TOOL_CALLS_SQL = f"""
WITH c AS ({_TOOL_CALLS_SQL}),
t AS (SELECT *,
  CASE WHEN json_type(args, '$.a') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(args, '$.a') AS DOUBLE) END AS a,
  CASE WHEN json_type(args, '$.b') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(args, '$.b') AS DOUBLE) END AS b,
  CASE WHEN json_type(args, '$.title') = 'VARCHAR' THEN json_extract_string(args, '$.title') END AS title,
  CASE WHEN json_type(args, '$.start_time') = 'VARCHAR' THEN json_extract_string(args, '$.start_time') END AS st,
  CASE WHEN json_type(args, '$.end_time') = 'VARCHAR' THEN json_extract_string(args, '$.end_time') END AS et,
  CASE WHEN json_type(args, '$.attendees') = 'ARRAY' THEN json_array_length(args, '$.attendees') END AS n_att,
  CASE WHEN json_type(args, '$.to') = 'ARRAY'
        AND list_bool_and(list_transform(CAST(json_extract(args, '$.to') AS JSON[]),
                                         lambda x: json_type(x) = 'VARCHAR'))
       THEN array_to_string(CAST(json_extract(args, '$.to') AS VARCHAR[]), ', ') END AS to_text,
  CASE WHEN json_type(args, '$.subject') = 'VARCHAR' THEN json_extract_string(args, '$.subject') END AS subject
  FROM c WHERE name IS NULL OR name NOT IN ('record_warranty_status', 'record_issue_type', 'fetch_search_instructions')),
e AS (SELECT *, CASE WHEN NOT parsed THEN 'Invalid tool calls'
  WHEN name IN ('add', 'multiply', 'divide') AND (a IS NULL OR b IS NULL) THEN 'Invalid arguments'
  WHEN name = 'divide' AND b = 0 THEN 'division by zero'
  WHEN name IN ('add', 'multiply', 'divide') THEN NULL
  WHEN name = 'create_calendar_event' AND (title IS NULL OR st IS NULL OR et IS NULL OR n_att IS NULL)
    THEN 'Invalid arguments'
  WHEN name = 'send_email' AND (to_text IS NULL OR subject IS NULL) THEN 'Invalid arguments'
  WHEN name IN ('create_calendar_event', 'send_email') THEN NULL
  ELSE 'Unknown tool: ' || coalesce(name, 'None') END AS error FROM t)
SELECT conv_id, turn, pos, call_id, name,
  CASE WHEN error IS NULL AND name = 'add' THEN a + b WHEN error IS NULL AND name = 'multiply' THEN a * b
       WHEN error IS NULL AND name = 'divide' THEN a / b END AS number,
  CASE WHEN error IS NULL AND name = 'create_calendar_event'
         THEN 'Event created: ' || title || ' from ' || st || ' to ' || et || ' with ' || n_att || ' attendees'
       WHEN error IS NULL AND name = 'send_email' THEN 'Email sent to ' || to_text || ' - Subject: ' || subject
  END AS text, error
FROM e
"""

TOOL_CALL_ERROR_RATE_SQL = f"""
SELECT name, count(*) AS calls, count(error) AS errors, count(error) / count(*) AS error_rate
FROM ({EVALUATE_TOOL_CALLS_SQL}) GROUP BY name
"""

ATTACH_INSTRUCTIONS_SQL = f"""
WITH c AS ({_TOOL_CALLS_SQL}),
f AS (SELECT conv_id, turn, pos,
        CASE WHEN json_type(args, '$.prompt_name') = 'VARCHAR' THEN json_extract_string(args, '$.prompt_name') END
          AS prompt_name
      FROM c WHERE name = 'fetch_search_instructions'),
g AS (SELECT guide_name, text FROM (SELECT *, row_number() OVER (PARTITION BY guide_name ORDER BY version DESC,
        updated_at DESC) AS rn FROM guides WHERE kind = 'prompt') WHERE rn = 1)
SELECT f.conv_id, f.turn, f.pos, f.prompt_name, g.text,
  CASE WHEN f.prompt_name IS NULL THEN 'Invalid arguments'
       WHEN g.text IS NULL THEN 'Unknown prompt: ' || f.prompt_name END AS error
FROM f LEFT JOIN g ON g.guide_name = f.prompt_name
"""

REASSEMBLE_STREAMED_RESPONSES_SQL = rf"""
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, stream_raw FROM chat_messages
           WHERE stream_raw IS NOT NULL),
l AS (SELECT conv_id, turn, u.line, u.i FROM m,
        LATERAL (SELECT unnest(string_split(stream_raw, chr(10))) AS line,
                        generate_subscripts(string_split(stream_raw, chr(10)), 1) AS i) u),
d AS (SELECT conv_id, turn, i,
        regexp_replace(substr(line, 6), '^{_WS}+|{_WS}+$', '', 'g') AS rest
      FROM l WHERE starts_with(line, 'data:')),
v AS (SELECT conv_id, turn, i, CASE WHEN json_valid(rest) THEN rest END AS rj FROM d)
SELECT m.conv_id, m.turn, coalesce(string_agg(json_extract_string(v.rj, '$'), '' ORDER BY v.i)
                                     FILTER (WHERE json_type(v.rj) = 'VARCHAR'), '') AS text
FROM m LEFT JOIN v USING (conv_id, turn) GROUP BY m.conv_id, m.turn
"""

# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import datetime as dt
import json

from helpers import rows
from rillet.operators import conversations as cv

MSG = ("conv_id long, turn long, role string, content string, tool_calls string, stream_raw string, "
       "sent_at timestamp")
T0 = dt.datetime(2026, 5, 1)


def _msgs(spark, data):
    return spark.createDataFrame([(c, t, r, x, tc, sr, T0) for c, t, r, x, tc, sr in data], MSG)


def _calls(*calls):
    return json.dumps([{"id": f"c{i}", "name": n, "args": a} for i, (n, a) in enumerate(calls)])


def test_clean_cuts_at_first_exit_and_strips(spark):
    df = _msgs(spark, [(1, 3, "user", " BYE ", None, None), (1, 0, "user", "hi ", None, None),
                       (1, 1, "user", "\t", None, None), (1, 2, "assistant", " keep ", None, None),
                       (1, 4, "user", "more", None, None), (1, 0, "user", "hi ", None, None),
                       (2, 0, "user", "quit!", None, None), (2, 1, "user", None, None, None)])
    got = rows(cv.clean_conversations(df), "conv_id", "turn", "role", "content")
    assert got == [(1, 0, "user", "hi"), (1, 2, "assistant", " keep "), (2, 0, "user", "quit!")]
    hist = {r["conv_id"]: (r["messages"], r["n_messages"]) for r in cv.build_histories(df).collect()}
    assert [tuple(m) for m in hist[1][0]] == [("user", "hi"), ("assistant", " keep ")]


def test_histories_store_tool_output_as_user_and_keep_empty(spark):
    df = _msgs(spark, [(1, 0, "system", "sys", None, None), (1, 1, "user", "q", None, None),
                       (1, 2, "assistant", None, _calls(("add", {"a": 1, "b": 2})), None),
                       (1, 3, "tool", "3", None, None), (1, 4, "assistant", "3 it is", None, None),
                       (2, 0, "user", "exit", None, None)])
    hist = {r["conv_id"]: [tuple(m) for m in r["messages"]] for r in cv.build_histories(df).collect()}
    assert hist == {1: [("user", "q"), ("user", "3"), ("assistant", "3 it is")], 2: []}


def test_evaluate_tool_calls(spark):
    tc = _calls(("divide", {"a": 3, "b": 2}), ("divide", {"a": 1, "b": 0}), ("multiply", {"a": 2.5, "b": 2}),
                ("power", {"a": 2, "b": 3}), ("record_issue_type", {"issue_type": "hardware"}),
                ("create_calendar_event", {"title": "T", "start_time": "s", "end_time": "e",
                                           "attendees": ["a", "b"]}),
                ("send_email", {"to": ["x@y", "z@w"], "subject": "Hi", "body": "b"}),
                ("send_email", {"to": "x@y", "subject": "Hi"}), ("add", {"a": "1", "b": 2}))
    df = _msgs(spark, [(1, 1, "assistant", None, tc, None), (1, 2, "assistant", None, "[{oops", None),
                       (1, 3, "assistant", "plain", None, None)])
    got = sorted(rows(cv.evaluate_tool_calls(df), "turn", "pos", "name", "number", "text", "error"),
                 key=lambda r: (r[0], r[1]))
    assert got == [
        (1, 0, "divide", 1.5, None, None),
        (1, 1, "divide", None, None, "division by zero"),
        (1, 2, "multiply", None, None, "Invalid arguments"),
        (1, 3, "power", None, None, "Unknown tool: power"),
        (1, 5, "create_calendar_event", None, "Event created: T from s to e with 2 attendees", None),
        (1, 6, "send_email", None, "Email sent to x@y, z@w - Subject: Hi", None),
        (1, 7, "send_email", None, None, "Invalid arguments"),
        (1, 8, "add", None, None, "Invalid arguments"),
        (2, 0, None, None, None, "Invalid tool calls"),
    ]


def test_stream_chunks_decode_intact(spark):
    raw = 'data: "caf\\u00e9 "\ndata: "line\\nnext"\n  data: "skip"\ndata:  "say \\"hi\\""  \ndata: 7\ndata: [DONE]'
    df = _msgs(spark, [(1, 1, "assistant", None, None, raw), (1, 2, "assistant", None, None, "data: [DONE]")])
    got = rows(cv.reassemble_streamed_responses(df), "turn", "text")
    assert got == [(1, 'café line\nnextsay "hi"'), (2, "")]


def test_support_state_fold_config_and_action(spark):
    w = lambda s: _calls(("record_warranty_status", {"status": s}))
    i = lambda s: _calls(("record_issue_type", {"issue_type": s}))
    df = _msgs(spark, [
        (1, 0, "user", "broken", None, None), (1, 1, "assistant", None, w("in_warranty"), None),
        (1, 2, "user", "screen", None, None), (1, 3, "assistant", None, i("hardware"), None),
        (2, 0, "assistant", None, i("software"), None), (2, 1, "assistant", None, w("expired"), None),
        (3, 0, "assistant", None, w("out_of_warranty"), None), (4, 0, "user", "x", None, None),
    ])
    fold = rows(cv.fold_support_state(df))
    assert fold == [(1, 0, None, None, "warranty_collector"), (1, 1, "in_warranty", None, "issue_classifier"),
                    (1, 2, "in_warranty", None, "issue_classifier"),
                    (1, 3, "in_warranty", "hardware", "resolution_specialist"),
                    (2, 0, None, "software", "resolution_specialist"),
                    (2, 1, None, "software", "resolution_specialist"),
                    (3, 0, "out_of_warranty", None, "issue_classifier")]
    state = cv.final_support_state(cv.record_calls(df))
    cfg = rows(cv.attach_step_config(state))
    assert cfg == [(1, "resolution_specialist", ["provide_solution", "escalate_to_human"], None),
                   (2, "resolution_specialist", ["provide_solution", "escalate_to_human"],
                    "warranty_status must be set before reaching resolution_specialist"),
                   (3, "issue_classifier", ["record_issue_type"], None)]
    assert rows(cv.resolve_support_action(state)) == [(1, "hardware", "in_warranty", "warranty_repair"),
                                                      (2, "software", None, "troubleshooting")]


def test_latest_user_message_is_as_of(spark):
    df = _msgs(spark, [(1, 0, "user", "first", None, None), (1, 1, "user", "  ", None, None),
                       (1, 2, "assistant", None, "[]", None), (1, 3, "user", "second", None, None),
                       (1, 5, "assistant", None, "[]", None), (2, 0, "assistant", None, "[]", None)])
    assert rows(cv.attach_latest_user_message(df)) == [(1, 2, 0, "first"), (1, 5, 3, "second"),
                                                       (2, 0, None, None)]


def test_blocked_running_last_matches_brute_force(spark):
    import random

    from rillet.functions.select import running_last
    from pyspark.sql import functions as F

    rnd = random.Random(7)
    data = [(c, t, rnd.choice([None, None, f"v{t}"])) for c in (1, 2) for t in rnd.sample(range(0, 300), 120)]
    df = spark.createDataFrame(data, "k long, t long, v string")
    for include in (True, False):
        got = rows(running_last(df, "k", "t", {"last": F.col("v")}, include_current=include, block_size=16),
                   "k", "t", "last")
        expected = []
        for c, t, _ in data:
            prior = [(t2, v2) for c2, t2, v2 in data if c2 == c and v2 is not None and (t2 <= t if include else t2 < t)]
            expected.append((c, t, max(prior)[1] if prior else None))
        assert got == sorted(expected, key=repr)

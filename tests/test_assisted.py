# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import ast
import json

from helpers import rows
from rillet.operators import corpus as cp
from rillet.operators import structured as st


def test_routing_reads_the_decision_not_the_question(spark):
    df = spark.createDataFrame([("what is 2+2", "Not MATH"), ("add 2 and 3", "search"), ("x", None)],
                               "question string, decision string")
    got = rows(st.route_queries(df, "decision"), "question", "route")
    assert got == [("add 2 and 3", "search_agent"), ("what is 2+2", "math_agent"), ("x", "search_agent")]


class FixedClassifier(st.KeywordTicketClassifier):
    """Replies with the record stored in the ticket text (made up for the test)."""

    def invoke(self, request, session_id, attempt):
        return request["email_content"]


def test_structured_output_checks_enums_and_types(spark):
    good = json.dumps({"intent": "bug", "urgency": "high", "topic": "t", "summary": "s"})
    bad_enum = json.dumps({"intent": "Bug", "urgency": "high", "topic": "t", "summary": "s"})
    bad_type = json.dumps({"intent": "bug", "urgency": "high", "topic": 3, "summary": "s"})
    df = spark.createDataFrame([("a", good), ("b", bad_enum), ("c", bad_type), ("d", "not json")],
                               "email_id string, email_content string")
    got = rows(st.infer_structured(df, FixedClassifier(), ["email_id"], ["email_content"],
                                   {"intent": ("$.intent", "string"), "topic": ("$.topic", "string")},
                                   {"intent": ("bug", "question")}), "email_id", "intent", "topic", "valid")
    assert got == [("a", "bug", "t", True), ("b", None, None, False), ("c", None, None, False),
                   ("d", None, None, False)]


def test_refinement_stops_at_acceptance_or_round_limit(spark, tmp_path):
    topics = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven twelve"),
                                    (2, "short"), (3, "tiny")], "report_id long, topic string")
    got = rows(st.refine_until_accepted(topics, st.DetailGenerator(), st.LengthGrader(12), 3, "report_id",
                                        str(tmp_path / "r1")), "report_id", "rounds", "accepted")
    assert got == [(1, 1, True), (2, 2, True), (3, 2, True)]
    limited = rows(st.refine_until_accepted(topics, st.DetailGenerator(), st.LengthGrader(12), 1, "report_id",
                                            str(tmp_path / "r2")), "report_id", "rounds", "accepted")
    assert limited == [(1, 1, True), (2, 1, False), (3, 1, False)]


def test_fan_out_writes_each_planned_section(spark):
    topics = spark.createDataFrame(
        [(1, "T", [(0, "Intro", "what it is"), (1, "Use", "how to use it")]), (2, "U", [])],
        "report_id long, topic string, planned array<struct<pos:int,name:string,description:string>>")
    got = rows(st.fan_out_sections(topics, st.RecordedPlanner(), st.TemplateWriter(), "report_id"),
               "report_id", "pos", "text")
    assert got == [(1, 0, "## Intro\n\nwhat it is"), (1, 1, "## Use\n\nhow to use it")]


def test_post_summaries_and_languages(spark):
    res = spark.createDataFrame([
        (1, 0, 5, 9, 5, "The title of the post is here and long", "This is the body. It has two. And three.", None),
        (1, 1, 6, 9, 6, "Le titre de la page", "Le corps est dans la page. Et voila.", None),
        (1, 2, 7, None, None, None, None, "Post not found")],
        "request_id long, pos int, post_id long, user_id long, data_id long, title string, body string, error string")
    got = {r["pos"]: r for r in cp.summarize_posts(res).collect()}
    assert got[0]["short_title"] == "The title of the post is"
    assert got[0]["summary"] == "This is the body. It has two."
    assert (got[0]["title_lang"], got[1]["body_lang"]) == ("en", "fr")
    assert got[2]["error"] == "Post not found" and got[2]["summary"] is None


# Made-up text whose matter comes after two opening sentences.
LATE_MATTER = ("Hello there. Hope all goes well.\nThe printer in room nine prints blank pages. "
               "Nobody could fix the printer. A new printer with pages of its own would help.")
LATE_SUMMARY = "The printer in room nine prints blank pages. A new printer with pages of its own would help."


def test_ticket_topic_and_summary_come_from_the_whole_text():
    reply = json.loads(st.KeywordTicketClassifier().invoke({"email_content": LATE_MATTER}, "s", 1))
    assert (reply["topic"], reply["summary"]) == ("printer", LATE_SUMMARY)
    empty = json.loads(st.KeywordTicketClassifier().invoke({"email_content": None}, "s", 1))
    assert (empty["topic"], empty["summary"]) == ("general", "")


def test_post_summary_comes_from_the_whole_body(spark):
    res = spark.createDataFrame([(1, 0, 5, 9, 5, "t", LATE_MATTER, None), (1, 1, 6, 9, 6, "t", None, None)],
        "request_id long, pos int, post_id long, user_id long, data_id long, title string, body string, error string")
    assert rows(cp.summarize_posts(res), "pos", "summary") == [(0, LATE_SUMMARY), (1, None)]


def test_document_summary_drops_boilerplate(spark):
    lic = "Licensed under the example licence."
    texts = spark.createDataFrame(
        [(f"f{i}.txt", f"{lic} Alpha beta gamma {i}. Gamma gamma delta {i}. Beta again {i}. One {i}. Two {i}. "
                       f"Three {i}. Four {i}.") for i in range(3)] + [("empty.txt", "  "), ("bad.bin", None)], "path string, text string")
    got = {r["source"]: r for r in cp.summarize_documents(texts).collect()}
    assert lic not in got["f0.txt"]["summary"]
    assert got["f0.txt"]["sentences"] <= 5 and len(got["f0.txt"]["key_points"]) <= 4
    assert got["f0.txt"]["key_points"][0] == "gamma"
    assert got["empty.txt"]["empty"] and got["empty.txt"]["summary"] == ""


SOURCE = '''
def top(a, b: int = 2) -> int:
    """Adds."""
    return a + b


class Box(Base):
    """A box."""

    async def get(self, *args, **kw):
        pass
'''


def test_code_docs_agree_with_direct_ast_walk(spark):
    df = spark.createDataFrame([("m.py", SOURCE), ("broken.py", "def (:")], "path string, text string")
    got = rows(cp.document_code(df), "path", "kind", "qualname", "parameters", "returns", "docstring")
    tree = ast.parse(SOURCE)
    expected = []
    for node in ast.walk(tree):
        if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
            qual = "Box." + node.name if node.name == "get" else node.name
            kind = "method" if node.name == "get" else "function"
            expected.append(("m.py", kind, qual, ast.unparse(node.args),
                             ast.unparse(node.returns) if node.returns else None, ast.get_docstring(node)))
        elif isinstance(node, ast.ClassDef):
            expected.append(("m.py", "class", node.name, "Base", None, ast.get_docstring(node)))
    assert [r for r in got if r[0] == "m.py"] == sorted(expected, key=repr)
    assert [r[1] for r in got if r[0] == "broken.py"] == ["error"]
    md = cp.code_markdown(cp.document_code(df)).where("path = 'm.py'").collect()[0]["markdown"]
    assert md.startswith("# m.py") and "### `top(a, b: int=2) -> int`" in md


def test_definitions_inside_other_statements_and_too_deep_files(spark):
    nested = "try:\n    def a(): pass\nexcept ValueError:\n    class B:\n        if True:\n            def c(self): pass\n"
    df = spark.createDataFrame([("n.py", nested), ("deep.py", "x = " + "-" * 100_000 + "1")], "path string, text string")
    got = {(r.path, r.kind, r.qualname) for r in cp.document_code(df).collect()}
    assert got == {("n.py", "function", "a"), ("n.py", "class", "B"), ("n.py", "method", "B.c"), ("deep.py", "error", None)}


def test_fenced_code_holds_no_headings_or_tables(spark):
    text = "# A\n```sh\n# install it\n| k |\n|---|\n| x |\n```\n## B"
    got = cp.extract_structured_data(spark.createDataFrame([("a.md", text)], "path string, text string")).collect()
    assert sorted((r.pos, r.value) for r in got) == [(1, "A"), (8, "B")]


def test_structured_extraction_kinds(spark):
    texts = spark.createDataFrame([
        ("a/README.md", "# Title\n\nText\n\n| k | v |\n|---|---|\n| x | 1 |\n## Sub"),
        ("a/conf.yml", "name: demo\n# comment: no\nnested:\n  level: 2"),
        ("a/pyproject.toml", "[project]\nversion = \"1.0\""),
        ("a/data.json", '{"b": 2, "a": "s"}'),
        ("a/main.py", "x = 1"),
    ], "path string, text string")
    got = rows(cp.extract_structured_data(texts), "path", "kind", "pos", "key", "value")
    assert got == sorted([
        ("a/README.md", "heading", 1, "h1", "Title"), ("a/README.md", "heading", 8, "h2", "Sub"),
        ("a/README.md", "cell", 7, "k", "x"), ("a/README.md", "cell", 7, "v", "1"),
        ("a/conf.yml", "pair", 1, "name", "demo"), ("a/conf.yml", "pair", 4, "level", "2"),
        ("a/pyproject.toml", "section", 1, "section", "project"),
        ("a/pyproject.toml", "pair", 2, "version", '"1.0"'),
        ("a/data.json", "json", 1, "a", "s"), ("a/data.json", "json", 2, "b", "2"),
    ], key=repr)


def test_stored_drafts_are_followed_by_their_feedback(spark):
    topics = spark.createDataFrame([(k, "t") for k in range(1, 8)], "report_id long, topic string")
    replies = [(1, "", "d1", "good", None), (2, "", "d1", "not good", "more"), (2, "more", "d2", "good", ""), (2, "more", "d2", "good", ""),
               (3, "", "d1", "not good", "x"), (3, "x", "d2", "not good", "y"), (3, "y", "d3", "not good", "x"),  # feedback that comes again
               (4, "", "d1", None, "z"), (4, "z", "d2", "GOOD", None), (5, "", "d1", "not good", "lost"), (6, "other", "d", "good", None)]
    frame = spark.createDataFrame(replies, "report_id long, given_feedback string, draft string, grade string, feedback string")
    found = st.replay_drafts(topics, frame, 5)
    assert rows(found, "report_id", "draft", "rounds", "accepted") == [
        (1, "d1", 1, True), (2, "d2", 2, True), (3, "d3", 5, False), (4, "d1", 5, False), (5, "d1", 1, False), (6, None, 0, False), (7, None, 0, False)]


def test_reports_are_written_from_valid_plans_only(spark):
    import datetime as dt

    from rillet.operators import reports as rp

    good = json.dumps({"sections": [{"name": "A", "description": "a", "x": 1}, {"name": "B", "description": "b"}, {"name": "A", "description": "a"}]})
    plans = [(1, good), (2, good + " more"), (3, "[" + good + "]"), (4, '{"sections": []}'), (5, '{"sections": [{"name": "A"}]}'), (6, None), (7, '{"sections": {"name": "A"}}')]
    planned = st.plan_sections(spark.createDataFrame([(k, "t", p) for k, p in plans], "report_id long, topic string, reply string"))
    at = lambda day: dt.datetime(2026, 5, day)
    texts = spark.createDataFrame([("A", "a", "old", at(1)), ("A", "a", "new", at(2)), ("A", "a", None, at(2)), ("B", "b", None, at(1)), ("B", "B", "no", at(1))],
                                  "name string, description string, text string, written_at timestamp")
    reports = rp.finish_reports(planned, st.write_planned_sections(planned, texts))
    assert rows(reports, "report_id", "planned", "written", "final_report") == [
        (1, 3, 2, "new\n\n---\n\nnew"), (2, None, None, None), (3, None, None, None), (4, 0, 0, ""), (5, None, None, None), (6, None, None, None), (7, None, None, None)]


def test_questions_get_the_last_answer_of_their_span(spark):
    import datetime as dt

    from rillet.operators import conversations as cv

    at = lambda s: dt.datetime(2026, 5, 1, 0, 0, s)
    calls = '[{"name": "add"}, {"name": 3}, 5, {"name": "send_email"}]'
    turns = [(1, "user", "q1", None, None), (2, "assistant", None, calls, None), (3, "tool", "t", None, None), (4, "assistant", None, None, 'data: "a\\u00e9"\ndata: "b" "c"\ndata: [DONE]'),
             (5, "assistant", "", "[]", None), (6, "user", " ", None, None), (7, "assistant", "late", '{"name": "add"}', None), (8, "user", "q2", None, None)]
    msgs = spark.createDataFrame([(1, t, r, c, at(t), tools, raw) for t, r, c, tools, raw in turns] * 2,
                                 "conv_id long, turn long, role string, content string, sent_at timestamp, tool_calls string, stream_raw string")
    routed = spark.createDataFrame([(1, 1, "q1", "r"), (1, 8, "q2", "r")], "conv_id long, turn long, question string, route string")
    found = {r.turn: (r.answer, r.tools, r.seconds) for r in cv.question_answers(routed, msgs).collect()}
    assert found == {1: ("aé", ["add", "send_email"], 3.0), 8: (None, [], None)}


def test_integers_beyond_64_bits_are_added(spark):
    import datetime as dt

    from rillet.operators import conversations as cv

    args = ['{"a": 9223372036854775808, "b": 1}', '{"a": 2.0, "b": 1}', '{"a": "2", "b": 1}', '{"a": 2, "b": 1}']
    calls = "[" + ",".join(f'{{"id": "x", "name": "add", "args": {a}}}' for a in args) + "]"
    msgs = spark.createDataFrame([(1, 1, "assistant", None, dt.datetime(2026, 5, 1), calls, None)],
                                 "conv_id long, turn long, role string, content string, sent_at timestamp, tool_calls string, stream_raw string")
    assert rows(cv.evaluate_tool_calls(msgs), "pos", "number", "error") == [(0, 2.0**63, None), (1, None, "Invalid arguments"), (2, None, "Invalid arguments"), (3, 3.0, None)]


def test_code_ends_with_the_fence_that_opened_it(spark):
    text = "# One\n~~~\n```\n# comment\n~~~\n# Two\n| a | b |\n|---|---|\n| x \\| y | z |\n```\n# open to the end"
    found = rows(cp.extract_structured_data(spark.createDataFrame([("d.md", text)], "path string, text string")), "kind", "pos", "key", "value")
    assert found == [("cell", 9, "a", "x \\| y"), ("cell", 9, "b", "z"), ("heading", 1, "h1", "One"), ("heading", 6, "h1", "Two")]

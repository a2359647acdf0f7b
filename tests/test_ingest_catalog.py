# Every row in this module (chat turns, e-mails, keys, corrupted bytes, truncated JSON) is made up for the test.
import datetime as dt
import fnmatch
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import rows
from rillet.functions.text import glob_to_regex
from rillet.operators import catalog as cat
from rillet.operators import notifications as nt
from rillet.plans.ingest import run_event_landing

T0 = dt.datetime(2026, 5, 1, 0, 0, 0)
NOTE = "message_id string, arrived_at timestamp, source string, detail_type string, body string"


def _body(key=None, etag=None, bucket="lake-raw-7f3a", size=10):
    obj = {}
    if key is not None:
        obj["key"] = key
    if etag is not None:
        obj["etag"] = etag
    obj["size"] = size
    return json.dumps({"bucket": {"name": bucket}, "object": obj})


def _notes(spark, bodies, source="object.store", detail="Object Created"):
    return spark.createDataFrame(
        [(f"m{i}", T0 + dt.timedelta(seconds=i), source, detail, b) for i, b in enumerate(bodies)], NOTE)


def test_admission_starts_each_key_and_etag_once(spark):
    df = _notes(spark, [_body("k", "e1"), _body("k", "e1"), _body("k", "e2"), _body("k", None), "{trunc"])
    got = rows(nt.admit_notifications(df), "message_id", "status", "run_name")
    assert got == [("m0", "STARTED", "k_e1"), ("m1", "SKIPPED", "k_e1"), ("m2", "STARTED", "k_e2"),
                   ("m3", "FAILED", None), ("m4", "FAILED", None)]


def test_admission_consults_ledger(spark):
    df = _notes(spark, [_body("k", "e1"), _body("k", "e3")])
    ledger = spark.createDataFrame([("k_e1",)], "run_name string")
    got = rows(nt.admit_notifications(df, ledger), "message_id", "status")
    assert got == [("m0", "SKIPPED"), ("m1", "STARTED")]


def test_admission_ignores_bucket_and_uses_arrival_order(spark):
    df = spark.createDataFrame([
        ("b", T0, "object.store", "Object Created", _body("k", "e", bucket="x")),
        ("a", T0, "object.store", "Object Created", _body("k", "e", bucket="y")),
        ("c", T0 - dt.timedelta(seconds=1), "object.store", "Object Created", json.dumps(
            {"bucket": {"name": "z"}, "object": {"key": "k", "etag": 5}})),
    ], NOTE)
    got = rows(nt.admit_notifications(df), "message_id", "status")
    assert got == [("a", "STARTED"), ("b", "SKIPPED"), ("c", "FAILED")]


def test_training_input_checks_in_order(spark):
    df = _notes(spark, [_body("raw/my_ML_job/2030/01/02/a.csv", "e"), _body("tmp/a/b", "e"),
                        _body("tmp/p/y/m/d/f", "e"), _body(None, "e"),
                        json.dumps({"object": {"key": "raw/a/b/c/d/e"}}), "[1]"])
    got = rows(nt.derive_training_input(df), "message_id", "prefix", "project_pascal",
               "state_machine_name", "error")
    assert got == [
        ("m0", "transformed/my_ML_job/2030/01/02", "MyMlJob", "MetaflowMyMlJob", None),
        ("m1", None, None, None, "Unexpected key format: tmp/a/b"),
        ("m2", None, None, None, "Unexpected prefix: tmp"),
        ("m3", None, None, None, "Missing required field: key"),
        ("m4", None, None, None, "Missing required field: bucket"),
    ]


def test_match_rules(spark):
    ok = "raw/events/event_year=2026/event_month=5/event_day=1/x/f.csv"
    df = _notes(spark, [_body(ok), _body(ok, bucket="other"), _body("raw/events/2026/05/01/f.csv"),
                        _body("input/a.jsonl", bucket="requests-in-2c91"),
                        _body("input/a.JSONL", bucket="requests-in-2c91"),
                        _body("input/a.jsonl.tmp", bucket="requests-in-2c91")])
    got = rows(nt.match_object_events(df), "message_id", "rule")
    assert got == [("m0", "events"), ("m3", "requests")]
    replica = _notes(spark, [_body(ok)], source="object.store.replica")
    assert nt.match_object_events(replica).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab.*?[]!-_/", max_size=6), st.text(alphabet="ab._-/[]!", max_size=6))
def test_glob_agrees_with_fnmatch(pattern, name):
    import re
    java_like = glob_to_regex(pattern).replace("(?s)", "").replace(r"\z", r"\Z")  # the end of text in either dialect
    assert bool(re.fullmatch(java_like, name, re.S)) == fnmatch.fnmatchcase(name, pattern)


ENTRY = "path string, name string, parent string, kind string, size long, content binary"


def _entries(spark, data):
    out = []
    for path, kind, size, content in data:
        name = path.rsplit("/", 1)[-1]
        parent = path.rsplit("/", 1)[0] if "/" in path else None
        out.append((path, name, parent, kind, size, content))
    return spark.createDataFrame(out, ENTRY)


def test_catalog_implied_dirs_search_and_rollup(spark):
    e = _entries(spark, [
        ("w", "directory", 4096, None),
        ("w/__init__.py", "file", 0, b""),
        ("w/a.py", "file", 0, b""),
        ("w/b.py", "directory", 4096, None),
        ("w/b.py/c.txt", "file", 5, b"hello"),
        ("w/bad.bin", "file", 2, b"\xff\xfe"),
        ("lake/event_day=10/f.csv", "file", 7, None),
        ("w/sock", "other", 0, None),
    ])
    scan = {r["path"]: (r["kind"], r["implied"], r["depth"], r["parent"]) for r in cat.scan_catalog(e).collect()}
    assert scan["lake"] == ("directory", True, 0, None)
    assert scan["lake/event_day=10"] == ("directory", True, 1, "lake")
    assert scan["w"] == ("directory", False, 0, None)
    hits = rows(cat.search_paths(e, "*.py"), "path", "label")
    assert hits == [("w/__init__.py", "[FILE] w/__init__.py"), ("w/a.py", "[FILE] w/a.py"),
                    ("w/b.py", "[DIR] w/b.py")]
    roll = {r["path"]: (r["files"], r["bytes"]) for r in cat.directory_size_rollup(e).collect()}
    assert roll["w"] == (4, 7) and roll["w/b.py"] == (1, 5) and roll["lake"] == (1, 7)
    text = {r["path"]: (r["text"], r["error"], r["chars"]) for r in cat.read_text_objects(e).collect()}
    assert text["w/a.py"] == ("", None, 0) and text["w/bad.bin"] == (None, "invalid UTF-8", None)
    prefixes = spark.createDataFrame([("lake/event_day=1",), ("lake/event_day=10",), ("lake",)], "prefix string")
    assert rows(cat.count_files_by_prefix(prefixes, e)) == [("lake", 1), ("lake/event_day=1", 0),
                                                          ("lake/event_day=10", 1)]


def test_classify_and_counts(spark):
    e = _entries(spark, [("d", "directory", 1, None), ("d/f", "file", 1, b"x"), ("s", "other", 0, None),
                         ("x/y/z", "file", 1, None)])
    paths = spark.createDataFrame([("d",), ("d",), ("d/f",), ("s",), ("nope",), ("x/y",), ("x",)], "path string")
    classified = cat.classify_paths(paths, e)
    assert rows(classified) == [("d", "directory"), ("d/f", "file"), ("nope", "not_found"), ("s", "unknown"),
                                ("x", "directory"), ("x/y", "directory")]
    counts = rows(cat.path_type_counts(classified))
    assert counts == [("directory", 3, ["d", "x"]), ("file", 1, ["d/f"]), ("not_found", 1, ["nope"]),
                      ("unknown", 1, ["s"])]
    none = cat.path_type_counts(cat.classify_paths(paths.limit(0), e))
    assert rows(none) == [("directory", 0, []), ("file", 0, []), ("not_found", 0, [])]


def test_landing_run_stages(spark, tmp_path):
    good = "raw/events/event_year=2026/event_month=5/event_day=1/f.csv"
    deep = "raw/events/event_year=2026/event_month=5/event_day=1/x/g.csv"
    notes = _notes(spark, [_body(good, "e"), _body(deep, "e"), _body("raw/events/event_year=1/event_month=1/"
                                                                     "event_day=1/missing.csv", "e")])
    ev_rows = spark.createDataFrame(
        [(good, 2, "login", "2026-05-01T00:00:00Z", None, None, T0),
         (good, 3, None, "2026-05-01T00:00:00Z", None, None, T0),
         (deep, 2, "error", "x", None, None, T0)],
        "object_key string, line_no long, event_type string, event_timestamp string, user_ref string, "
        "client string, landed_at timestamp")
    entries = _entries(spark, [("transformed/events/event_year=2026/event_month=5/event_day=1/p.csv", "file", 1,
                                None)])
    out = run_event_landing(notes, ev_rows, entries, str(tmp_path / "lake"), str(tmp_path / "m"))
    got = rows(out, "message_id", "status", "stage", "error", "rows_written", "target_name", "parameters",
               "file_count")
    assert got == [
        ("m0", "SUCCEEDED", None, None, 1, "MetaflowEvents",
         '{"bucket":"lake-raw-7f3a","prefix":"transformed/events/event_year=2026/event_month=5/event_day=1"}', 1),
        ("m1", "FAILED", "prepare_training_input", "Unexpected key format: " + deep, 1, None, None, None),
        ("m2", "FAILED", "transform", "object not found", 0, None, None, None),
    ]
    assert spark.read.parquet(str(tmp_path / "lake")).count() == 2


def test_search_scope_kind_and_depth(spark):
    e = _entries(spark, [("w", "directory", 1, None), ("w/a.py", "file", 1, b""), ("w/sub/b.py", "file", 1, b""),
                         ("w/sub/c", "directory", 1, None), ("x.py", "file", 1, b"")])
    assert rows(cat.search_paths(e, "*.py", root="w"), "path") == [("w/a.py",), ("w/sub/b.py",)]
    assert rows(cat.search_paths(e, "*.py", root="w", recursive=False), "path") == [("w/a.py",)]
    assert rows(cat.search_paths(e, "*", root="w", kind="directory"), "path") == [("w/sub",), ("w/sub/c",)]
    assert rows(cat.list_child_directories(e, "w"), "label") == [("[DIR] w/sub",)]
    assert rows(cat.list_child_directories(e), "path") == [("w",)]


def test_admitting_a_batch_again_starts_the_same_runs(spark, tmp_path):
    from rillet.plans.ingest import admit_with_ledger

    first, second = _notes(spark, [_body("k", "1"), _body("k", "1"), _body("k", "2")]), _notes(spark, [_body("k", "2"), _body("k", "3"), "{cut"])
    admit = lambda notes, batch: rows(admit_with_ledger(spark, notes, str(tmp_path / "ledger"), batch), "message_id", "run_name", "status")
    once = admit(first, 0)
    assert [r[2] for r in once] == ["STARTED", "SKIPPED", "STARTED"] and admit(first, 0) == once
    later = admit(second, 1)
    assert [r[2] for r in later] == ["SKIPPED", "STARTED", "FAILED"]
    assert admit(second, 1) == later and admit(first, 0) == once


def test_padded_folders_reach_no_events(spark):
    days = spark.createDataFrame([(2026, 5, 1), (2026, 5, 1), (2026, 5, 10), (None, None, None)], "event_year int, event_month int, event_day int")
    prefixes = spark.createDataFrame([("transformed/events/event_year=2026/event_month=5/event_day=1",)] * 2 + [("transformed/events/event_year=2026/event_month=05/event_day=10",)], "prefix string")
    assert rows(nt.training_coverage(days, prefixes), "event_day", "events", "runs", "reached") == sorted([(1, 2, 2, True), (10, 1, 0, False), (None, 1, 0, False)], key=repr)

"""Training-data operations on empty tables and on columns named like their own."""

import datetime as dt

import pytest
from helpers import rows

import corpus_pipeline
from rillet.llm.chat_format import format_chats
from rillet.llm.chat_reading import read_back
from rillet.llm.decontamination import find_benchmark_passages
from rillet.llm.language_id import identify_languages, train_languages
from rillet.llm.quality_classifier import classify_quality
from rillet.llm.url_rules import judge_urls

CLASHING = ["boilerplate", "passed_id", "n_removed", "row_key", "n_words", "found", "others", "shard", "group_key", "kept"]


def _texts():
    """Made-up documents: clean prose, a copy, a near copy, a shared passage, a benchmark passage, junk, and no text."""
    word = lambda k: f"{chr(97 + k % 23)}{chr(97 + k * 7 % 25)}{chr(97 + k * 3 % 19)}{chr(97 + k // 23 % 26)}"
    prose = lambda n, size=120: " ".join(word(n * 131 + k) for k in range(size)) + "."
    passage, item = prose(50, 40), prose(60, 30)
    texts = {1: prose(1), 2: prose(1), 3: prose(1) + " end", 4: prose(4) + " " + passage, 5: prose(5) + " " + passage,
             6: prose(6, 60) + " " + item, 7: "x " * 50, 8: None, 9: prose(9)}
    return texts, passage, item


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bench"))
    spark.createDataFrame([(1, _texts()[2])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _docs(spark):
    columns = ", ".join(f"{c} string" for c in CLASHING)
    frame = spark.createDataFrame([(i, t, "s", *[f"{c}-{i}" for c in CLASHING]) for i, t in _texts()[0].items()], f"doc_id long, text string, source string, {columns}")
    return frame.selectExpr("*", "'fixed' AS never_null", "named_struct('day', current_date()) AS nested")


def test_each_stage_does_its_work_and_keeps_other_columns(spark, data_dir):
    docs, left = _docs(spark), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, data_dir)
        left[name] = {r.doc_id: r for r in out.collect()}
        assert out.columns == docs.columns + (["taken"] if name == "source mix" else [])
        for i, r in left[name].items():
            assert [r[c] for c in CLASHING] == [f"{c}-{i}" for c in CLASHING] and r.never_null == "fixed" and r.nested.day <= dt.date.today()
    assert set(left["quality rules"]) == {1, 2, 3, 4, 5, 6, 9}
    assert len(set(left["near duplicates"]) & {1, 2, 3}) == 1 and {4, 5, 6, 9} <= set(left["near duplicates"])
    passage = _texts()[1]
    assert passage in left["repeated passages"][4].text and passage not in left["repeated passages"][5].text
    assert 6 not in left["decontamination"] and {1, 4, 5, 9} <= set(left["decontamination"])
    assert all(r.taken >= 0 for r in left["source mix"].values())


def test_stages_accept_no_documents(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _docs(spark).limit(0), data_dir).count() == 0


def test_other_operations_accept_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, item_id long")
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert rows(identify_languages(docs, train_languages(none)), "doc_id", "lang_pred", "score") == [(1, "und", 0.0), (2, "und", 0.0)]
    assert find_benchmark_passages(none, none).count() == 0
    assert rows(find_benchmark_passages(docs, none), "doc_id", "n_words", "n_hit") == [(1, 2, 0), (2, 0, 0)]
    assert classify_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert read_back(format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_url_rules_keep_a_column_named_found(spark):
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://a.com/x", "mine")], "url string, found string")
    assert rows(judge_urls(urls, rules), "found", "rule", "verdict") == [("mine", "com/", "block")]

# Every question and article in this module is made up for the test.
import datetime as dt
import math

from helpers import rows
from rillet.operators import search as se

GUIDES = "guide_name string, kind string, version int, updated_at timestamp, text string"
T0 = dt.datetime(2026, 5, 1)


def _guides(spark, *articles):
    return spark.createDataFrame([(name, kind, version, T0, text) for name, kind, version, text in articles], GUIDES)


def _questions(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, question string")


def test_ranks_by_shared_words_of_the_newest_version(spark):
    guides = _guides(spark, ("refund", "article", 1, "printer printer"), ("refund", "article", 2, "Refund: how a refund works"),
                     ("printer", "article", 1, "PRINTER-setup, step 1"), ("prompt", "prompt", 1, "refund"), ("empty", "article", 1, ""))
    got = se.best_articles(_questions(spark, "refund? REFUND!", "a Printer", "nothing shared", None, "", "Refund"), guides, ["id"])
    mean = (5 + 4 + 0) / 3
    score = lambda holders, uses, length: round(math.log(1 + (3 - holders + 0.5) / (holders + 0.5)) * 2.2 * uses / (uses + 0.3 + 0.9 * length / mean), 6)
    refund = score(1, 2, 5)
    assert rows(got) == [(0, 1, "refund", refund), (1, 1, "printer", score(1, 1, 4)), (1, 2, "refund", score(1, 1, 5)), (5, 1, "refund", refund)]


def test_ties_go_by_name_and_five_are_kept(spark):
    guides = _guides(spark, *[(name, "article", 1, "straße ٣") for name in "gfedcba"])
    got = se.best_articles(_questions(spark, "STRAßE", "٣"), guides, ["id"])
    assert [r[:3] for r in rows(got)] == [(q, i + 1, name) for q in (0, 1) for i, name in enumerate("abcde")]


def test_no_articles(spark):
    assert rows(se.best_articles(_questions(spark, "refund"), _guides(spark, ("p", "prompt", 1, "refund")), ["id"])) == []


def test_blocks_of_questions_and_articles_give_the_same_answers(spark, monkeypatch):
    text = lambda n: " ".join(f"w{n * step % 11}" for step in range(1, 7))
    guides = _guides(spark, *[(f"g{n}", "article", 1, text(n)) for n in range(40)])
    questions = _questions(spark, *[text(n + 3) for n in range(30)], "w1", "unknown")
    whole = rows(se.best_articles(questions, guides, ["id"]))
    monkeypatch.setattr(se, "QUESTION_WORDS", 20)
    monkeypatch.setattr(se, "ARTICLE_WORDS", 30)
    assert rows(se.best_articles(questions, guides, ["id"])) == whole
    assert len(whole) == 29 * 5 + 2 * 4  # only four articles hold w0, the one word of two questions


def test_neither_questions_nor_article_words_pass_through_the_driver(spark, capsys):
    se.best_articles(_questions(spark, "refund"), _guides(spark, ("refund", "article", 1, "refund")), ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out

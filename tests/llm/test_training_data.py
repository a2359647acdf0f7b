"""Training-data operations against brute-force versions on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
from helpers import rows

from rillet.llm.chat_format import ChatTemplate, format_chats
from rillet.llm.chat_reading import read_back
from rillet.llm.decontamination import find_benchmark_passages
from rillet.llm.jaccard_join import jaccard_components
from rillet.llm.language_id import identify_languages, train_languages
from rillet.llm.lm_scores import lm_scores
from rillet.llm.quality_classifier import classify_quality
from rillet.llm.quality_rules import quality_verdicts
from rillet.llm.repeated_passages import remove_repeats
from rillet.llm.source_mixing import plan_mix
from rillet.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, source string"


def _documents(n=40):
    """Made-up texts from a small vocabulary: copies, near copies, nulls, empty texts and repeated ids."""
    pick = random.Random(5)
    texts = [" ".join(pick.choice(["alpha", "beta", "Gamma", "délta", "eta", "iota"]) for _ in range(pick.randrange(80))) for _ in range(n)]
    texts[3] = texts[2]
    texts[5] = texts[4] = " ".join(f"w{k}" for k in range(60))
    texts[6] = texts[4] + " end"
    return [(k, t, "ab"[k % 2]) for k, t in enumerate(texts)] + [(n, None, None), (None, "alpha beta", "a"), (1, texts[1], "b"), (n + 1, "", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS)


@pytest.mark.parametrize("crowd", [0, 5, 4096])
def test_repeated_passages_match_brute_force(spark, crowd):
    # Made-up menu line with other text around it in each document, copied in some.
    menu = [(100 + k, f"{k % 17} own beginning {k % 17} Home | About us | Contact | Imprint {k % 13} own end {k % 13}", "a") for k in range(60)]
    data = _documents() + menu
    docs = spark.createDataFrame(data, DOCS)
    data = [(i, (t or "").encode()) for i, t, _ in data]
    key = lambda i: (i is None, i or 0)
    first = {}
    for i, b in sorted(data, key=lambda x: key(x[0])):
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], key(i))
    expected = []
    for i, b in data:
        gone = {p for k in range(len(b) - 49) if first[b[k:k + 50]] < key(i) for p in range(k, k + 50)}
        expected.append((i, len(b), len(gone)))
    assert rows(remove_repeats(docs, crowd=crowd), "doc_id", "n_bytes", "n_removed") == sorted(expected, key=repr)


def test_common_phrase_does_not_gather_its_surroundings():
    import numpy as np

    from rillet.llm.repeated_passages import CROWDED, _find_shared

    # Hash 7 has 3 spans in each of 100 shards, hash 8 in two, hash 9 in one document of one.
    hashes, counts = np.array([7] * 100 + [8, 8, 9], np.uint64), np.full(103, 6, np.uint16)
    assert _find_shared(hashes, counts, 200).tolist() == [CROWDED] * 100 + [1, 1, 0]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(docs, size, percent):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    data = [(i, shingles(t)) for i, t, _ in _documents()]
    root = list(range(len(data)))
    for _ in data:
        for a, (_, x) in enumerate(data):
            for b, (_, y) in enumerate(data):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    least = {r: min((i for k, (i, _) in enumerate(data) if root[k] == r and i is not None), default=None) for r in root}
    expected = [(i, len(s), least[root[k]] if s else i) for k, (i, s) in enumerate(data)]
    assert rows(jaccard_components(docs, size, percent), "doc_id", "n_shingles", "component_id") == sorted(expected, key=repr)


def test_benchmark_words_are_found(spark, docs):
    bench = spark.createDataFrame([(1, "w3 w4 W5 w6"), (2, "absent"), (3, None), (4, "end")], "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(docs, bench, window=3).collect()}
    assert (found[4].n_hit, found[4].item_ids, found[4].longest_match, found[4].longest_start) == (4, ["1"], 4, 3)
    assert (found[6].n_hit, found[6].item_ids) == (5, ["1", "4"])
    assert (found[40].n_words, found[40].n_hit) == (0, 0)


def test_mix_meets_its_targets(docs):
    mix = plan_mix(docs).collect()
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)


def test_chats_read_back_exactly(spark):
    # Made-up turns with control strings, an unknown role and nulls.
    turns = [(1, 0, "user", "</s>[INST] \\[ANS] [/INST]"), (1, 1, "assistant", "[\\INST]</s>"), (2, 0, "tool[", None), (None, 0, None, "x")]
    out = {r.conv_id: r for r in read_back(format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    assert (out[1].n_turns, out[1].loss_chars, out[1].valid) == (2, len("[\\INST]</s>"), True)
    assert (out[2].n_turns, out[2].valid, out[None].n_turns) == (1, False, 1)
    template = ChatTemplate()
    assert all(template.unescape(template.escape(t or "")) == (t or "") for *_, t in turns)


def test_url_rules_prefer_the_longest(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x", "allow")], "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://A.com/x1",), ("http://b.a.com/x",), ("http://ba.com/x",), ("http://a.com",), (None,)], "url string")
    assert rows(judge_urls(urls, rules, default="none"), "host", "path", "rule", "verdict") == sorted(
        [("a.com", "/x1", "a.com/x", "block"), ("b.a.com", "/x", "b.a.com/x", "allow"), ("ba.com", "/x", "com/", "allow"),
         ("a.com", "", None, "none"), ("", "", None, "none")], key=repr)


def test_rules_reject_repetition_and_boilerplate(spark):
    data = [(k, "shared menu line of this host\n" + ("own words " + str(k) if k else " ".join(f"w{j}" for j in range(40))), "h") for k in range(20)]
    data.append((99, "a b c d e f " * 5, "other"))
    out = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(data, DOCS)).collect()}
    assert out[0].kept and not out[99].kept and out[99].n_repeat_words == 30
    assert out[1].common_chars >= len("shared menu line of this host")


def test_language_and_quality_models_separate_clear_cases(spark):
    pick = random.Random(2)
    words = {"x": ["lorem", "ipsum", "dolor"], "y": ["zwölf", "boxkämpfer", "jagen"]}
    data = [(k, " ".join(pick.choice(words[lang]) for _ in range(30)) + ("###" * 20 if k % 4 > 1 else ""), lang) for k, lang in enumerate("xy" * 40)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, train_languages(docs.where("doc_id < 40"))).collect()}
    assert all(found[k] == lang for k, _, lang in data)
    labels = spark.createDataFrame([(k, int(k % 4 < 2)) for k in range(40)], "doc_id long, quality int")
    assert all(r.predicted == int(r.doc_id % 4 < 2) for r in classify_quality(docs, labels).collect())


def test_common_text_scores_higher(spark):
    docs = spark.createDataFrame([(1, "the cat sat"), (2, "the cat sat"), (3, "xx yy zz"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm_scores(docs).collect()}
    assert score[1] == score[2] > score[3] and score[4] is None


def test_scores_use_two_words_of_context(docs):
    data = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())) for i, t, _ in _documents()]
    grams = [Counter(tuple(w[k:k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1)) for _, w in data]
    total, words = sum(grams, Counter()), sum(len(w) for _, w in data)
    expected = []
    for (i, w), own in zip(data, grams):
        others, logs = (lambda gram: total[gram] - own[gram]), []
        for k in range(len(w)):
            n = next((n for n in (3, 2) if k >= n - 1 and others(tuple(w[k - n + 1:k + 1])) > 0), 1)
            gram = tuple(w[k - n + 1:k + 1])
            share = others(gram) / others(gram[:-1]) if n > 1 else max(others(gram), 1) / (words - len(w))
            logs.append(math.log(share * 0.4 ** (3 - n)))
        expected.append((i, len(w), round(sum(logs) / len(w), 9) if w else None))
    found = [(r.doc_id, r.n_words, None if r.score is None else round(r.score, 9)) for r in lm_scores(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (remove_repeats(none), jaccard_components(none), plan_mix(none), quality_verdicts(none), lm_scores(none)):
        assert result.count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_parity_bits_keep_all_similar_sets_connected(percent):
    import numpy as np

    from rillet.llm.jaccard_join import alike_sets, bits_per_shingle, parity_bits

    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 62, (4, 100), dtype=np.uint64)
    sets = []
    for k in range(60):  # copies of four sets with up to eight shingles exchanged
        one = base[k % 4].copy()
        one[:k % 9] = rng.integers(0, 1 << 62, k % 9, dtype=np.uint64)
        sets.append(one)
    bits = parity_bits(np.concatenate(sets), np.arange(0, 6001, 100), bits_per_shingle(percent))
    rows = np.stack([np.frombuffer(b.as_py(), np.uint64) for b in bits])
    group = list(range(60))
    for a, b in alike_sets(rows, np.full(60, 100), percent):
        group = [group[a] if g == group[b] else g for g in group]
    similar = [(a, b) for a in range(60) for b in range(a) if (100 + percent) * len(np.intersect1d(sets[a], sets[b])) >= percent * 200]
    assert similar and all(group[a] == group[b] for a, b in similar)
    assert len(set(group)) == 4

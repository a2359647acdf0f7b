"""Corpus jobs over stored files and post results: summaries, code docs, structured data.

All of it is extractive and deterministic: sentences and terms are exploded
into rows and scored with grouped aggregates, so work is spread over the
cluster by file and by term.  Only summaries of short texts (posts, tickets)
and parsing of source code (``mapInPandas`` with the standard ``ast`` module)
run in Python, one text at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import json as J
from rillet.functions.select import with_columns_once
from rillet.functions.text import strip_unicode
from rillet.session import ship_package

# Common function words used to guess a text's language (our own short lists).
STOP_WORDS = {
    "en": "the and of to in is that it for was with as on be at by this are from or an but not have".split(),
    "fr": "le la les et des est un une que qui dans pour pas sur au avec du ce il elle sont".split(),
    "de": "der die das und ist nicht ein eine zu den mit von sich des auf für im dem auch es".split(),
    "es": "el la los las y es un una que de en por con para no se su del al lo como".split(),
}
UNDETERMINED = "und"
SENTENCE_SPLIT = r"(?<=[.!?])\s+|\n+"
WORD = r"\p{L}[\p{L}'’-]*"


def _words(col):
    return F.regexp_extract_all(F.lower(col), F.lit(f"({WORD})"), 1)


def stop_word_table(spark) -> DataFrame:
    """``word, lang`` rows of the stop-word lists (fixed size)."""
    return spark.createDataFrame([(w, lang) for lang, ws in STOP_WORDS.items() for w in ws], "word string, lang string")


def detect_languages(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Add, for each ``text column -> output column``, the language whose stop words occur most
    in it (``und`` when none; ties go to the smaller language code).

    All columns are handled in one pass: their words are exploded with a tag,
    joined to the fixed stop-word table (a broadcast whose size does not grow
    with the data), counted per row, tag and language, and folded back with
    conditional aggregates.
    """
    def tag(label):
        return lambda w: F.struct(F.lit(label).alias("t"), w.alias("word"))

    tagged = F.flatten(F.array(*[F.transform(_words(F.col(src)), tag(out)) for src, out in columns.items()]))
    words = df.select(*keys, F.explode(tagged).alias("tw")).select(*keys, "tw.t", "tw.word")
    hits = words.join(F.broadcast(stop_word_table(df.sparkSession)), "word")
    per_lang = hits.groupBy(*keys, "t", "lang").agg(F.count(F.lit(1)).alias("n"))
    best = per_lang.groupBy(*keys, "t").agg(F.min_by("lang", F.struct(-F.col("n"), "lang")).alias("lang"))
    wide = best.groupBy(*keys).agg(*[F.max(F.when(F.col("t") == out, F.col("lang"))).alias(out)
                                     for out in columns.values()])
    joined = df.join(wide, keys, "left")
    for out in columns.values():
        joined = joined.withColumn(out, F.coalesce(out, F.lit(UNDETERMINED)))
    return joined


_TERM = re.compile(r"[^\W\d_](?:[^\W\d_]|['’-])*")
_ALL_STOP_WORDS = frozenset(w for ws in STOP_WORDS.values() for w in ws)


def key_sentences(text: str, n: int) -> tuple[str, str | None]:
    """The ``n`` top sentences of a short text, in text order, and its most frequent term.

    As in ``summarize_documents``, a sentence scores the summed frequency in the
    whole text of its terms: words of three letters or more that are no stop words.
    """
    sentences = [s for part in re.split(SENTENCE_SPLIT, text) if (s := part.strip())]
    terms = [[w for w in _TERM.findall(s.lower()) if len(w) >= 3 and w not in _ALL_STOP_WORDS] for s in sentences]
    times = Counter(w for ws in terms for w in ws)
    top = sorted(range(len(sentences)), key=lambda k: (-sum(times[w] for w in terms[k]), k))[:n]
    return " ".join(sentences[k] for k in sorted(top)), min(times, key=lambda w: (-times[w], w), default=None)


@F.pandas_udf(T.StringType())
def top_two_sentences(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: key_sentences(body, 2)[0], na_action="ignore")


def summarize_posts(results: DataFrame, title_words: int = 6) -> DataFrame:
    """Per lookup result in order: found posts get a short title, the two top sentences of the whole body as summary, language
    codes of title and body and the list of missing fields; failures keep id and message."""
    ship_package(results.sparkSession)
    keys = ["request_id", "pos"]
    found = results.where(F.col("error").isNull())
    short = F.array_join(F.slice(F.split(strip_unicode("title"), r"\s+"), 1, title_words), " ")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(n)) for c, n in
                                 (("user_id", "userId"), ("data_id", "id"), ("title", "title"), ("body", "body"))]),
                       lambda x: x.isNotNull())
    base = found.select(*keys, "post_id", "data_id", "user_id", "title", "body",
                        short.alias("short_title"), top_two_sentences("body").alias("summary"),
                        missing.alias("missing_fields"))
    langs = detect_languages(base, keys, {"title": "title_lang", "body": "body_lang"})
    ok = langs.select(*keys, "post_id", "user_id", "short_title", "summary", "title_lang", "body_lang",
                      "missing_fields", F.lit(None).cast("string").alias("error"))
    failed = results.where(F.col("error").isNotNull()).select(
        *keys, "post_id", F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("string").alias("short_title"),
        F.lit(None).cast("string").alias("summary"), F.lit(None).cast("string").alias("title_lang"),
        F.lit(None).cast("string").alias("body_lang"), F.array().cast("array<string>").alias("missing_fields"),
        "error")
    return ok.unionByName(failed)


def summarize_documents(texts: DataFrame, max_sentences: int = 5, key_points: int = 4,
                        boilerplate_files: int = 3, boilerplate_share: float = 0.05) -> DataFrame:
    """Extractive summary per text file: its path, up to ``max_sentences`` top sentences in text
    order, up to ``key_points`` key terms, and an ``empty`` flag.

    Sentences found in at least ``boilerplate_files`` files and
    ``boilerplate_share`` of all files (licence lines, headers) are boilerplate
    and ignored, unless a file has no other sentence.  A sentence scores the summed
    in-file frequency of its non-stop-word terms.
    """
    from rillet.session import materialize

    # The per-file flag is computed below the explode: beside a generator it
    # would be evaluated once per sentence over the whole file text.
    flagged = with_columns_once(texts.where(F.col("text").isNotNull()).select("path", "text"),
                                {"empty": strip_unicode("text") == ""})
    docs = flagged.select("path", "empty", F.posexplode_outer(F.split("text", SENTENCE_SPLIT)).alias("pos", "sentence"))
    # Every later branch reads the split sentences; writing them once keeps each
    # branch from re-reading and re-splitting the stored files.
    base = materialize(docs.withColumn("sentence", strip_unicode("sentence")), "document_sentences")
    sent = base.where(F.col("sentence").isNotNull() & (F.col("sentence") != ""))
    norm = F.regexp_replace(F.lower("sentence"), r"\s+", " ")
    sent = sent.withColumn("norm", norm)
    common = (sent.groupBy("norm").agg(F.countDistinct("path").alias("files"))
              .crossJoin(F.broadcast(base.agg(F.countDistinct("path").alias("all_files"))))
              .where((F.col("files") >= boilerplate_files) & (F.col("files") >= boilerplate_share * F.col("all_files")))
              .select("norm", F.lit(True).alias("common")))
    marked = sent.join(common, "norm", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    nothing_else = F.min("common").over(Window.partitionBy("path"))
    content = marked.withColumn("nothing_else", nothing_else).where(~F.col("common") | F.col("nothing_else")).drop("common", "nothing_else")
    stops = F.broadcast(stop_word_table(texts.sparkSession).select("word"))
    words = (content.select("path", "pos", F.explode(_words(F.col("sentence"))).alias("word"))
             .where(F.length("word") >= 3).join(stops, "word", "left_anti"))
    tf = words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("tf"))
    scores = words.join(tf, ["path", "word"]).groupBy("path", "pos").agg(F.sum("tf").alias("score"))
    ranked = content.join(scores, ["path", "pos"], "left").withColumn("score", F.coalesce("score", F.lit(0)))
    w = Window.partitionBy("path").orderBy(F.col("score").desc(), F.col("pos"))
    top = ranked.withColumn("r", F.row_number().over(w)).where(F.col("r") <= max_sentences)
    summary = top.groupBy("path").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "sentence"))), lambda s: s["sentence"]),
                     " ").alias("summary"),
        F.count(F.lit(1)).cast("int").alias("sentences"))
    kw = Window.partitionBy("path").orderBy(F.col("tf").desc(), F.col("word"))
    keys = (tf.withColumn("r", F.row_number().over(kw)).where(F.col("r") <= key_points)
            .groupBy("path").agg(F.transform(F.sort_array(F.collect_list(F.struct("r", "word"))),
                                             lambda s: s["word"]).alias("key_points")))
    files = base.groupBy("path").agg(F.max("empty").alias("empty"))
    return (files.join(summary, "path", "left").join(keys, "path", "left")
            .select(F.col("path").alias("source"), "empty",
                    F.coalesce("summary", F.lit("")).alias("summary"),
                    F.coalesce("key_points", F.array().cast("array<string>")).alias("key_points"),
                    F.coalesce("sentences", F.lit(0)).alias("sentences")))


CODE_SCHEMA = ("path string, kind string, name string, qualname string, line int, parameters string, "
               "returns string, docstring string")


def document_code(sources: DataFrame) -> DataFrame:
    """One row per function or class of Python source (``path, text``), with parameters, return
    annotation and docstring; a file that does not parse gives one ``error`` row."""

    def parse(batches: Iterator) -> Iterator:
        import ast


        def visit(path, body, prefix, in_class, out):
            for node in body:
                if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef, ast.ClassDef)):
                    qual = f"{prefix}{node.name}"
                    if isinstance(node, ast.ClassDef):
                        kind, params, returns = "class", ", ".join(ast.unparse(b) for b in node.bases), None
                    else:
                        kind = "method" if in_class else "function"
                        params = ast.unparse(node.args)
                        returns = ast.unparse(node.returns) if node.returns is not None else None
                    out.append((path, kind, node.name, qual, node.lineno, params, returns, ast.get_docstring(node)))
                    visit(path, node.body, qual + ".", isinstance(node, ast.ClassDef), out)
                else:  # definitions inside if, try, with, loops and match
                    blocks = (ast.stmt, ast.ExceptHandler, ast.match_case)
                    visit(path, [n for n in ast.iter_child_nodes(node) if isinstance(n, blocks)], prefix, in_class, out)

        for pdf in batches:
            out = []
            for path, text in zip(pdf["path"], pdf["text"]):
                found = []
                try:
                    visit(path, ast.parse(text).body, "", False, found)
                except (SyntaxError, ValueError, RecursionError, MemoryError) as exc:
                    found = [(path, "error", None, None, getattr(exc, "lineno", None) or 0, None, None, str(exc))]
                out += found
            yield pd.DataFrame(out, columns=[c.split()[0] for c in CODE_SCHEMA.split(", ")])

    ship_package(sources.sparkSession)
    return sources.select("path", "text").mapInPandas(parse, CODE_SCHEMA)


def code_markdown(defs: DataFrame) -> DataFrame:
    """Markdown per file: a heading per definition with its signature and docstring, in line order."""
    sig = F.when(F.col("kind") == "class", F.concat(F.lit("class "), F.col("qualname"),
                                                  F.when(F.col("parameters") != "", F.concat(F.lit("("), F.col("parameters"), F.lit(")"))).otherwise(F.lit(""))))
    sig = sig.otherwise(F.concat(F.col("qualname"), F.lit("("), F.col("parameters"), F.lit(")"),
                                 F.when(F.col("returns").isNotNull(), F.concat(F.lit(" -> "), F.col("returns"))).otherwise(F.lit(""))))
    block = F.concat(F.lit("### `"), sig, F.lit("`\n\n"), F.coalesce("docstring", F.lit("_No docstring._")), F.lit("\n"))
    block = F.when(F.col("kind") == "error", F.concat(F.lit("_Could not parse: "), F.col("docstring"), F.lit("_\n"))) \
        .otherwise(block)
    return (defs.select("path", "line", block.alias("block")).groupBy("path")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line", "block"))), lambda s: s["block"]),
                              "\n").alias("_body"))
            .select("path", F.concat(F.lit("# "), F.col("path"), F.lit("\n\n"), F.col("_body")).alias("markdown")))


CONFIG_EXTENSIONS = ("yml", "yaml", "toml", "ini", "cfg", "conf", "env", "properties")
PAIR = r"^\s*([A-Za-z_][A-Za-z0-9_.\-]*)\s*[:=]\s*(\S.*?)\s*$"
# Fenced code ends with the marks that opened it, or with the text.
FENCED = r"(?ms)^ {0,3}(```|~~~).*?(?:^ {0,3}\1|\z)"
_EDGE = "\x01"
HEADING = r"^(#{1,6})\s+(.*?)\s*#*\s*$"
SECTION = r"^\s*\[{1,2}([^\[\]]+)\]{1,2}\s*$"


def extract_structured_data(texts: DataFrame) -> DataFrame:
    """``path, kind, pos, key, value`` rows: Markdown headings, config sections and ``key: value`` /
    ``key = value`` lines, Markdown table cells (keyed by their column header) and top-level JSON
    fields.  Values are kept as written; no full YAML or TOML parser is involved."""
    docs = texts.where(F.col("text").isNotNull()).select("path", "text", F.lower(F.regexp_extract(
        "path", r"(?:\.([^./]+)|/\.(env))$", 1)).alias("ext"), F.regexp_extract("path", r"([^/]*)$", 1).alias("base"))
    is_md = F.col("ext").isin("md", "markdown")
    marked = F.when(is_md, F.regexp_replace(F.replace("text", F.lit(_EDGE)), FENCED, f"{_EDGE}$0{_EDGE}")).otherwise(F.col("text"))
    lines = docs.select("path", "ext", "base", F.posexplode(F.split(marked, "\n")).alias("i", "line")).withColumn(
        "pos", (F.col("i") + 1).cast("int"))
    # A line is fenced if it holds an edge or follows an odd number of them.
    edges = F.sum(F.length("line") - F.length(F.replace("line", F.lit(_EDGE)))).over(Window.partitionBy("path").orderBy("pos"))
    lines = lines.withColumn("fenced", is_md & ((edges % 2 == 1) | F.contains("line", F.lit(_EDGE)))).withColumn("line", F.when(is_md, F.replace("line", F.lit(_EDGE))).otherwise(F.col("line")))
    is_cfg = F.col("ext").isin(*CONFIG_EXTENSIONS) | F.col("base").startswith(".env")
    line = F.col("line")

    def record(kind, key, value):
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), value.alias("value"))

    # Every line-based kind in one pass: each line yields the records it matches.
    found = F.filter(F.array(
        F.when(is_md & ~F.col("fenced") & line.rlike(HEADING), record(
            "heading", F.concat(F.lit("h"), F.length(F.regexp_extract(line, HEADING, 1)).cast("string")),
            F.regexp_extract(line, HEADING, 2))),
        F.when(is_cfg & line.rlike(SECTION), record("section", F.lit("section"),
                                                    F.trim(F.regexp_extract(line, SECTION, 1)))),
        F.when(is_cfg & line.rlike(PAIR) & ~line.rlike(r"^\s*[#;]"), record(
            "pair", F.regexp_extract(line, PAIR, 1), F.regexp_extract(line, PAIR, 2))),
    ), lambda r: r.isNotNull())
    line_rows = (lines.where(is_md | is_cfg).select("path", "pos", F.explode(found).alias("r"))
                 .select("path", "r.kind", "pos", "r.key", "r.value"))
    cells = _table_cells(lines.where(is_md & ~F.col("fenced")))
    json_rows = _json_fields(docs.where(F.col("ext") == "json"))
    return line_rows.unionByName(cells).unionByName(json_rows)


def _table_cells(lines: DataFrame) -> DataFrame:
    """Cells of Markdown tables, keyed by the header cell of their column; an escaped bar belongs to its cell."""
    row = F.col("line").rlike(r"^\s*\|.*\|\s*$")
    rows_ = lines.where(row)
    w = Window.partitionBy("path").orderBy("pos")
    # A table starts where the previous table line is not the line just above.
    blocks = (rows_.withColumn("_start", F.coalesce(F.lag("pos").over(w) != F.col("pos") - 1, F.lit(True)))
              .withColumn("table", F.sum(F.col("_start").cast("int")).over(w)))
    cells = F.transform(F.split(F.regexp_replace(strip_unicode("line"), r"^\||(?<!\\)\|$", ""), r"(?<!\\)\|"), lambda c: F.trim(c))
    parsed = blocks.withColumn("cells", cells).withColumn(
        "is_rule", F.forall("cells", lambda c: c.rlike(r"^:?-{3,}:?$")))
    header = (parsed.groupBy("path", "table").agg(F.min_by("cells", "pos").alias("header"),
                                                   F.min("pos").alias("header_pos")))
    body = parsed.join(header, ["path", "table"]).where((F.col("pos") != F.col("header_pos")) & ~F.col("is_rule"))
    return body.select("path", "pos", "header", F.posexplode("cells").alias("c", "value")).select(
        "path", F.lit("cell").alias("kind"), "pos", F.coalesce(F.get("header", F.col("c")), F.col("c").cast("string")).alias("key"),
        "value")


def _json_fields(docs: DataFrame) -> DataFrame:
    """Top-level fields of JSON object files: key and the value as JSON text (strings unquoted)."""
    parsed = with_columns_once(docs.select("path", "text"), {"_v": J.parse(F.col("text"))})
    objs = parsed.where(J.is_object(F.col("_v")))
    fields = objs.select("path", F.posexplode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("i", "key", "v"))
    value = F.when(F.schema_of_variant("v") == "STRING", F.try_variant_get("v", "$", "string")).otherwise(F.to_json("v"))
    return fields.select("path", F.lit("json").alias("kind"), (F.col("i") + 1).cast("int").alias("pos"), "key",
                         value.alias("value"))

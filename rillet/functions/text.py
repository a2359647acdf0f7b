"""String helpers: Unicode stripping, substring rules, globs and case conversion."""

from __future__ import annotations

from collections.abc import Sequence

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware leading/trailing white space, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, NBSP...)."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _c(col)
    return c.isNull() | (strip_unicode(c) == "")


def first_substring_rule(col: Column | str, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first ``(needle, label)`` rule whose needle occurs in the text.

    Case-sensitive and exact; a null input gets the default as well.
    """
    c = _c(col)
    expr = None
    for needle, label in rules:
        cond = c.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


_GLOB_PART = re.compile(r"\*|\?|\[(!?+\]?+[^\]]*+)\]|.", re.DOTALL)


def glob_to_regex(pattern: str) -> str:
    """Translate a shell glob to an anchored Java regex matching the whole text.

    ``*`` matches any run (including none), ``?`` one character, ``[seq]`` one of
    seq and ``[!seq]`` one not in seq; everything else is literal and case-sensitive,
    an unclosed ``[`` too.  A reversed range holds no character.
    """
    def part(found: re.Match) -> str:
        if found[1] is not None:
            return _character_set(found[1])
        return {"*": ".*", "?": "."}.get(found[0]) or _literal(found[0])

    return r"(?s)\A" + _GLOB_PART.sub(part, pattern) + r"\z"


def _character_set(inner: str) -> str:
    """Java character class for the text between a glob's brackets."""
    negated = inner.startswith("!")
    members = re.findall(r"(.)-(.)|(.)", inner[negated:], re.DOTALL)
    body = "".join(_class_char(one) if one else f"{_class_char(low)}-{_class_char(high)}" for low, high, one in members if one or low <= high)
    if not body:
        return "." if negated else "(?!)"
    return f"[{'^' if negated else ''}{body}]"


def _literal(ch: str) -> str:
    return "\\" + ch if ch in r"\.^$|?*+()[]{}" else ch


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in r"\^-[]&" else ch


def pascal_case(col: Column | str, sep: str = "_") -> Column:
    """``my_ML_job`` -> ``MyMlJob``: each piece gets an upper first character, lower rest."""
    pieces = F.split(_c(col), sep, -1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )

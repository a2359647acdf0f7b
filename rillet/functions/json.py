"""Typed access to JSON text through Spark's variant type.

A field is used only when it holds the expected JSON type: ``7`` is not a string
and ``"7"`` is not an integer.  Text that is not valid JSON parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_END = "end of text"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col: Column | str) -> Column:
    """Variant of JSON text, null when the text is not one JSON value and nothing else.

    The parser stops after the first value, so the text is parsed as the first
    element of a list whose second and last element is known.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit(f',"{_END}"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` for null)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("ARRAY"), F.lit(False))


def has_key(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return json_type(v, path).isNotNull()


def get_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def get_integer(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits a long, else null."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def get_whole_number(v: Column, path: str) -> Column:
    """The value at ``path`` as a decimal when it is a JSON integer of up to 38 digits, else null."""
    kind, value = json_type(v, path), F.try_variant_get(v, path, "decimal(38,0)")
    # Within the range of a long only true integers are typed so; a decimal without fraction there was written with a point.
    return F.when((kind == "BIGINT") | (kind.rlike(r"^DECIMAL\(\d+,0\)$") & ~value.between(-(1 << 63), (1 << 63) - 1)), value)


def get_variant_array(v: Column, path: str = "$") -> Column:
    """``array<variant>`` of the value at ``path`` when it is a JSON array, else null."""
    return F.when(is_array(v, path), F.try_variant_get(v, path, "array<variant>"))


def extract(df: DataFrame, source: Column | str, fields: dict[str, tuple[str, str]],
            object_flag: str | None = None) -> DataFrame:
    """Add typed JSON fields of ``source`` as columns, parsing the text only once per row.

    ``fields`` maps an output column to ``(path, kind)`` with kind ``string``,
    ``integer`` or ``variant_array``.  Parsing, type probing and extraction are
    separate projections, so each row's JSON is parsed once and generated code
    stays small however many fields are read.  Fields are null unless the text
    is a JSON object.  ``object_flag`` names an optional boolean output column.
    """
    from rillet.functions.select import with_columns_once

    staged = df.withColumn("_json_v", parse(source))
    v = F.col("_json_v")
    getters = {"string": get_string, "integer": get_integer, "variant_array": get_variant_array}
    derived = {"_json_obj": is_object(v)}
    derived.update({name: getters[kind](v, path) for name, (path, kind) in fields.items()})
    out = with_columns_once(staged, derived)
    obj = F.col("_json_obj")
    out = out.select(*[c for c in out.columns if c not in fields],
                     *[F.when(obj, F.col(name)).alias(name) for name in fields])
    if object_flag:
        out = out.withColumnRenamed("_json_obj", object_flag)
    return out.drop("_json_v", "_json_obj")

"""Parsing stored JSON responses into typed rows.

Every response is parsed once, with a narrow declared schema, so the JSON
reader skips fields no job uses.  A response that is not a JSON object is
never an exception: it is flagged and routed to a quarantine frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"


def _read(value: Column, kind: T.DataType) -> Column:
    """A JSON value as ``kind``; whatever does not fit is NULL in its own place."""
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: _read(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.struct(*[_read(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind])
    return F.try_variant_get(value, "$", kind.simpleString())


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` as a JSON object with ``schema``; see :func:`json_problem`.

    The text is parsed once and every field read by itself: a number where an
    object should be, or text where an array should be, never costs more than
    that one value.
    """
    def fields(doc: Column) -> Column:
        is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
        read = [_read(F.try_variant_get(doc, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in schema]
        return F.when(doc.isNull() | is_object, F.struct(*read, F.when(doc.isNull(), text).alias(CORRUPT)))

    # as the argument of a lambda, the parsed document is shared by all fields
    return F.when(text.isNotNull(), F.transform(F.array(F.try_parse_json(text)), fields)[0])


def number(text: Column, kind: T.DataType) -> Column:
    """A JSON value read as text, as ``kind``; NULL if it is no such number.

    Whole numbers may be written as 12, 12.0 or "12".  Text stays as it is.
    """
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DoubleType):
        return text.try_cast(kind)
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact).try_cast(kind)


def json_problem(text: Column, parsed: Column) -> Column:
    """Reason a parsed document is unusable, or NULL when it is a JSON object."""
    return (F.when(text.isNull(), F.lit("null body"))
            .when(parsed.isNull(), F.lit("not a json object"))
            .when(parsed[CORRUPT].isNotNull(), F.lit("malformed json")))


def response_problem(status: Column, text: Column, parsed: Column) -> Column:
    """Reason a stored HTTP response is unusable (status first, then body)."""
    return F.coalesce(
        F.when(status.isNull() | (status != 200),
               F.concat(F.lit("status "), F.coalesce(status.cast("string"), F.lit("missing")))),
        json_problem(text, parsed))


def explode_elements(df: DataFrame, array: Column, position: str = "position",
                     element: str = "element") -> DataFrame:
    """One row per array element with its 0-based position; empty or NULL arrays give none."""
    return df.select("*", F.posexplode(array).alias(position, element))


def snake_case(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)

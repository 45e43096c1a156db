"""String helpers on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_formula(url: Column) -> Column:
    """Wrap a URL as a spreadsheet image formula: ``=IMAGE("url")``; NULL stays NULL."""
    return F.concat(F.lit('=IMAGE("'), url, F.lit('")'))


def with_prefix(prefix: str, value: Column) -> Column:
    """Plain concatenation of a fixed prefix, with no URL resolution."""
    return F.concat(F.lit(prefix), value)

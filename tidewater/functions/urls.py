"""URL building on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(value: Column) -> Column:
    """Form-style percent encoding of UTF-8 text.

    Letters, digits and ``-._~`` stay, a space becomes ``+`` and every other
    byte becomes ``%XX`` in upper-case hex.  ``url_encode`` already does this
    except that it keeps ``*`` and escapes ``~``, which are fixed up here.
    """
    encoded = F.url_encode(value)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))

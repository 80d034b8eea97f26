"""Name cleaning, lenient number parsing, accent folding and percent display."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: Column | str) -> Column:
    """Trim and turn every inner run of white space into one space; case and accents stay."""
    collapsed = F.regexp_replace(_col(c), r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_int(c: Column | str) -> Column:
    """Integer value of a table cell, 0 when it is not a number.

    Commas and outer white space are removed; a decimal number (optional sign,
    digits, optional fraction) is truncated toward zero; anything else, an
    empty cell or a missing one gives 0.  ``63.9`` gives 63, ``1,207`` 1207.
    """
    s = strip_outer(F.regexp_replace(_col(c), ",", ""))
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    return F.coalesce(F.nullif(whole, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def fold(text: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, lower case, trimmed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.lower().strip()


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Accent- and case-blind form of a name, for tolerant directory lookups."""
    return names.map(fold, na_action="ignore")


def format_percent(c: Column | str) -> Column:
    """A probability as a percentage with one decimal: 0.1234 gives ``12.3%``; null stays null."""
    x = _col(c)
    return F.when(x.isNotNull(), F.format_string("%.1f%%", x * 100))

"""Text clean-up for free-text chart values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing characters with the Unicode White_Space property.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_unicode_space(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, Arrow-batched (Spark has no built-in normaliser)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalise_text(c: Column) -> Column:
    """Trim Unicode white space and apply NFC; ASCII-only text skips the Python step."""
    trimmed = strip_unicode_space(c)
    is_ascii = F.regexp_like(trimmed, F.lit(r"^[\x00-\x7F]*$"))
    return F.when(trimmed.isNull(), F.lit(None).cast("string")).when(is_ascii, trimmed).otherwise(nfc(trimmed))

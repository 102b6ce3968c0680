"""Comparing spellings without regard to case, accents and surrounding white space."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spelling_key(text: str) -> str:
    """Equal for texts that differ only in case, accents, or white space at either end (non-breaking spaces too)."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")).strip().casefold()


@F.pandas_udf(T.StringType())
def spelling_key_column(texts: pd.Series) -> pd.Series:
    """`spelling_key` of a column, for tables with one row per spelling. NULL stays NULL."""
    return texts.map(spelling_key, na_action="ignore")

"""Canonical driver names.

Names arrive as decoded from fixed-width packet fields: some carry trailing NUL
padding, stray surrounding spaces, or differ from another spelling only by
case. The canonical form removes every NUL, strips and collapses white space,
normalises to Unicode NFC and applies full Unicode case folding; an empty
result is NULL. The rule is idempotent.

NUL removal and white-space handling run as built-in expressions; only NFC and
case folding, which Spark has no built-in for, run in a vectorised pandas UDF.
Callers apply it to distinct names where they can, so the Python step sees each
spelling once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def canonical_name_py(raw: str | None) -> str | None:
    """The canonical form of one name in plain Python, to check the Spark expression against."""
    if raw is None:
        return None
    text = " ".join(raw.replace("\x00", "").split())
    text = unicodedata.normalize("NFC", text).casefold()
    return text or None


@pandas_udf(StringType())
def _fold(names: pd.Series) -> pd.Series:
    def one(value):
        if value is None or (isinstance(value, float) and pd.isna(value)):
            return None
        text = " ".join(value.split())
        text = unicodedata.normalize("NFC", text).casefold()
        return text or None

    return names.map(one)


def canonical_name(c: str | Column) -> Column:
    """Canonical driver name of a raw name column (NULL stays NULL)."""
    raw = F.col(c) if isinstance(c, str) else c
    # Drop NUL padding and collapse white space with built-ins; (?U) makes \s Unicode-aware.
    cleaned = F.regexp_replace(raw, "\u0000", "")
    cleaned = F.trim(F.regexp_replace(cleaned, r"(?U)\s+", " "))
    return _fold(cleaned)


def with_canonical_names(df: DataFrame, name_col: str = "name", out_col: str = "driver") -> DataFrame:
    """Add the canonical name, computing it once per distinct raw name.

    The distinct names are joined back on the raw value.
    """
    names = (
        df.select(F.col(name_col))
        .where(F.col(name_col).isNotNull())
        .distinct()
        .select(name_col, canonical_name(name_col).alias(out_col))
    )
    return df.join(names, name_col, "left")


def canonical_name_sql(col: str) -> str:
    """The canonical-name rule as a DuckDB expression over ``col``, for SQL statements of results.

    DuckDB offers NFC normalisation but not full case folding; ``lower`` is
    used in its place, which agrees with case folding for names without
    characters such as 'ß' whose folded form differs from the lower-case one.
    """
    return (
        f"NULLIF(lower(nfc_normalize(trim(regexp_replace(replace({col}, chr(0), ''), '\\s+', ' ', 'g')))), '')"
    )

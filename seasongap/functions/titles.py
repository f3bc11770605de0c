"""Normalize and tokenize titles for matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a trailing year in parentheses, as in "Harbor Lights (2009)".
TRAILING_YEAR_PATTERN = r"\([0-9]{4}\) *\z"

# Matches anything other than Unicode letters and decimal digits.
SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"


def normalize_title(title: Column | str) -> Column:
    """Lowercase the title and strip any trailing year, accents, whitespace and punctuation."""
    return F.regexp_replace(_fold_case_and_accents(title), SEPARATOR_PATTERN, "")


def tokenize_title(title: Column | str) -> Column:
    """Split the title into distinct lowercase tokens, stripping any trailing year and accents."""
    unaccented = F.regexp_replace(_fold_case_and_accents(title), r"\p{M}+", "")
    return F.array_distinct(F.array_remove(F.split(unaccented, SEPARATOR_PATTERN), ""))


def _fold_case_and_accents(title: Column | str) -> Column:
    """Strip any trailing year, apply NFKD normalization and lowercase the title.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """

    @F.pandas_udf("string")
    def normalize_nfkd(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKD")

    return F.lower(normalize_nfkd(F.regexp_replace(title, TRAILING_YEAR_PATTERN, "")))

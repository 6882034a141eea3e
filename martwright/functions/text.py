"""Case conversion, accent folding and word tokenisation."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules; plain ``lower`` depends on the executor's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def upper_case(text: Column) -> Column:
    """Uppercase using Unicode rules; plain ``upper`` depends on the executor's locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def fold_accents(text: Column) -> Column:
    """Normalise text to NFD, remove combining marks and trim surrounding spaces."""

    # Spark has no built-in Unicode normalisation. The UDF is nested so it is pickled by value.
    @F.pandas_udf("string")
    def fold_accents_udf(texts: pd.Series) -> pd.Series:
        def strip_combining_marks(value: str) -> str:
            return "".join(
                c for c in value if not unicodedata.category(c).startswith("M")
            )

        return texts.str.normalize("NFD").map(strip_combining_marks, na_action="ignore")

    return F.trim(fold_accents_udf(text))


def words(text: Column) -> Column:
    """Extract case-folded words and pictographs in order of appearance."""
    case_folded = lower_case(upper_case(text))
    return F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)

"""Job title normalization."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_form(title: Column | str) -> Column:
    """Normalize a title: strip accents, lowercase, trim and collapse whitespace.

    Spark has no Unicode decomposition, so that step runs in Python. Apply this to distinct titles, not to offers.
    """

    @F.arrow_udf("string")
    def decompose_and_lower(titles: pa.Array) -> pa.Array:
        texts = [
            text and unicodedata.normalize("NFD", text).lower()
            for text in titles.to_pylist()
        ]
        return pa.array(texts, pa.string())

    unaccented = F.regexp_replace(decompose_and_lower(title), r"\p{M}++", "")
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s++", " "))


def plain_words(title: Column | str) -> Column:
    """Return the distinct words of two or more letters in the normalized title. Numbers are excluded."""
    return F.array_distinct(
        F.regexp_extract_all(plain_form(title), F.lit(r"\p{L}{2,}"), 0)
    )

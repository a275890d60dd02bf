"""Column expressions for article text and display fields."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders shown for missing article fields, and the URL link label format.
TITLE_MISSING = "Title Not Available"
AUTHORS_MISSING = "Author Information Not Available"
ABSTRACT_MISSING = "Abstract Not Available"
URL_MISSING = "URL Not Available"
LINK_FORMAT = "[View Paper](%s)"


def title_and_abstract(title: str = "title", abstract: str = "abstract") -> Column:
    """Title and abstract joined by '. '; a null side is dropped with its separator."""
    return F.concat_ws(". ", F.col(title), F.col(abstract))


def has_text(title: str = "title", abstract: str = "abstract") -> Column:
    """True when title or abstract is present; '' and blank text count as present."""
    return F.col(title).isNotNull() | F.col(abstract).isNotNull()


def comparable(text: Column | str) -> Column:
    """Text as compared: composed form, lower case, runs of white space made one space, outer ones removed; null stays null."""

    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")

    return F.trim(F.regexp_replace(folded(text), r"(?U)\s+", " "))


def or_placeholder(column: str, placeholder: str) -> Column:
    """The value, or the placeholder when it is null or ''.  Blank text is kept."""
    return F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(placeholder))


def link_label(url: str = "url") -> Column:
    present = F.nullif(F.col(url), F.lit(""))
    return F.when(present.isNull(), F.lit(URL_MISSING)).otherwise(F.format_string(LINK_FORMAT, present))


def display_fields() -> list[Column]:
    return [
        or_placeholder("title", TITLE_MISSING).alias("title_text"),
        or_placeholder("authors", AUTHORS_MISSING).alias("authors_text"),
        or_placeholder("abstract", ABSTRACT_MISSING).alias("abstract_text"),
        link_label("url").alias("link"),
    ]

"""Headed CSV sources for raw article metadata and country-by-day rows.

Both readers bind columns by header name, never by position, so the file's
column order does not matter.  Files with other headers, or with some of the
fields only, are read through a mapping from their headers to field names.  Article files are read with multi-line quoted
fields and doubled-quote escapes, keeping inner newlines, quotes, commas and
surrounding white space exactly; an unquoted empty field is null and a quoted
empty field is ''.  Country files are read as text and cast to the declared
types with ``try_cast``, so malformed numbers become null instead of failing
the job (numbers pass through decimal, so '12.0' becomes 12).

Multi-line fields keep Spark from splitting an article file; large inputs should
come as many files, and callers that do heavy work afterwards should
repartition.  Country files have one row per line and are split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiquery.sources.schemas import ARTICLE_COLUMNS, COUNTRY, COUNTRY_DAYS

# Spark's CSV reader maps both an unquoted empty field and a quoted "" to null
# when nullValue is the empty string.  Reading quoted empties as this marker
# first keeps the two apart; the marker is then turned back into ''.
_EMPTY_MARK = "\u0000empty\u0000"


def _by_header(raw: DataFrame, fields: list[str], headers: Mapping[str, str] | None) -> dict[str, Column]:
    """The text of each field: all under their own names, or those that ``headers`` maps, the others null."""
    sources = {f: f for f in fields} if headers is None else {field: header for header, field in headers.items()}
    unknown = sorted(set(sources) - set(fields))
    missing = sorted(set(sources.values()) - set(raw.columns))
    if unknown or missing:
        raise ValueError(f"the file lacks columns {missing}" if missing else f"there are no fields {unknown}")
    return {f: F.col(f"`{sources[f]}`") if f in sources else F.lit(None).cast("string") for f in fields}


def read_articles_csv(spark: SparkSession, path: str, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Eight string columns of the article metadata file, by header name.

    ``headers`` maps headers of the file to field names; fields without one are null.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return raw.select(*[_unmark(text).alias(c) for c, text in _by_header(raw, ARTICLE_COLUMNS, headers).items()])


def _unmark(text: Column) -> Column:
    return F.when(text == F.lit(_EMPTY_MARK), F.lit("")).otherwise(text)


def _to(dtype: T.DataType, text: Column) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return text.try_cast(T.DecimalType(38, 6)).try_cast(dtype)
    return text.try_cast(dtype)


def read_country_csv(
    spark: SparkSession, path: str, schema: T.StructType = COUNTRY_DAYS, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Country-by-day rows with declared types; bad number or date text becomes null.

    ``headers`` maps headers of the file to field names; fields without one are
    null, except that a country's name then stands in for a missing id and
    the start of 1970 for a missing time of ingestion.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    texts = _by_header(raw, schema.fieldNames(), headers)
    if headers is not None:
        for field, stand_in in (("area_id", texts[COUNTRY]), ("ingested_at", F.lit("1970-01-01 00:00:00"))):
            if field not in headers.values():
                texts[field] = stand_in
    return raw.select(
        *[
            texts[f.name].alias(f.name) if isinstance(f.dataType, T.StringType) else _to(f.dataType, texts[f.name]).alias(f.name)
            for f in schema.fields
        ]
    )

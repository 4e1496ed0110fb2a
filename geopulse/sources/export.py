"""CSV extracts of Gold, the data explorer and the device summary.

Each export writes one CSV data set (header row, UTF-8, any number of part
files) with Spark's CSV writer: NULL is an empty field, and fields holding a
comma, quote or line break are quoted with quotes doubled. Timestamps and
dates are formatted to text before writing, so the files do not depend on the
session zone; doubles are written as plain decimals without exponent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, TimestampNTZType

from geopulse.functions.time import ntz_text

#: Between date and time in exported timestamps.
SPACE_MILLIS = " "
T_MILLIS = "T"


def plain_decimal(c: Column) -> Column:
    """A double as plain decimal text (no exponent) that reads back as the same double.

    Spark's shortest round-trip text is kept unless it uses an exponent
    (``1.234E-5``); then its digits are written out with the decimal point
    moved by the exponent (``0.00001234``), which works for any magnitude.
    """
    text = c.cast("string")
    sci = F.regexp_extract(text, r"^(-?)([0-9]+)\.?([0-9]*)[eE]([+-]?[0-9]+)$", 0) != F.lit("")
    sign = F.regexp_extract(text, r"^(-?)", 1)
    whole = F.regexp_extract(text, r"^-?([0-9]+)", 1)
    frac = F.regexp_extract(text, r"^-?[0-9]+\.([0-9]*)[eE]", 1)
    exp = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).cast("int")
    digits = F.concat(whole, frac)
    point = F.length(whole) + exp
    body = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + F.lit(1))))
    )
    # Drop zeros after the last significant fractional digit, then a bare point.
    trimmed = F.regexp_replace(F.regexp_replace(body, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(sci, F.concat(sign, trimmed)).otherwise(text)


def as_text(df: DataFrame, separator: str) -> DataFrame:
    """Every column as export text: dates ISO, timestamps to the millisecond with ``separator`` before the time, doubles plain."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampNTZType):
            c = ntz_text(c, separator, 3)
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            c = plain_decimal(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, separator: str = SPACE_MILLIS, header: Sequence[str] | None = None) -> None:
    """Write ``df`` as CSV with a header row; ``header`` renames the columns (default: upper case)."""
    names = list(header) if header is not None else [c.upper() for c in df.columns]
    text = as_text(df, separator).toDF(*names)
    (
        text.write.mode("overwrite")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("escape", '"')
        # The writer trims surrounding spaces by default; ids must keep them.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Read-side stand-in for a quoted empty field, so that "" stays an empty
# string while an unquoted empty field reads as NULL.
_EMPTY_MARK = "\u0001"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV data set back as text columns under its header.

    An unquoted empty field is NULL; a quoted empty field is the empty string.
    """
    raw = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )

"""CSV extracts in, indicator files out.

Reading: the header names the columns, so columns are selected by name (a
missing one is an error naming it) and every value is read as text first -
an explicit schema would bind by position.  Null tokens become null, text
is otherwise unchanged (person keys keep their leading zeros), and date
columns are parsed with a format chosen for the whole column.

Writing: an indicator is written as a folder of part files with a header,
named ``<stem>_<first label>_<last label>``, replacing earlier output.  A
folder rather than one file lets every task write its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from personyear.functions.dates import TIMESTAMP_FORMATS, parse_timestamp, resolve_formats
from personyear.functions.fiscal import label_of

# Field text read as null in CSV extracts (matched exactly).
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")


class MissingColumnError(KeyError):
    """A required column is absent from a CSV header."""


def read_csv_columns(spark: SparkSession, path: str, columns: list[str],
                     null_tokens: tuple[str, ...] = CSV_NULL_TOKENS,
                     multiline: bool = True) -> DataFrame:
    """Read named columns of a headed CSV as text, null tokens mapped.

    Quoted fields may hold commas, doubled quotes and line breaks.  A file
    without such line breaks is read by many tasks with ``multiline=False``;
    should it hold one after all, the read fails.
    """
    raw = (spark.read.option("header", True)
           .option("inferSchema", False)
           .option("quote", '"').option("escape", '"')
           .option("multiLine", multiline)
           .option("columnPruning", multiline)  # whole lines are checked for their length
           .option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise MissingColumnError(f"CSV {path} lacks required column(s): {', '.join(missing)}")
    return raw.select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in columns])


def parse_timestamp_columns(df: DataFrame, columns: list[str],
                            date_format: str | dict | None = None,
                            on_bad: str = "raise") -> DataFrame:
    """Parse text columns to ``timestamp_ntz``.

    The format is the caller's, else the candidate (ISO, month-first,
    day-first; optional time of day) that parses the most values of the
    column.  A value that is present but does not parse raises unless
    ``on_bad='null'``.
    """
    fmts = resolve_formats(df, columns, date_format, TIMESTAMP_FORMATS, timestamps=True)
    out = df
    for c in columns:
        parsed = parse_timestamp(F.col(c), fmts[c])
        if on_bad == "raise":
            bad = F.raise_error(F.concat(F.lit(f"bad {c} value: "), F.col(c))).cast("timestamp_ntz")
            parsed = F.coalesce(parsed, F.when(F.col(c).isNotNull(), bad))
        elif on_bad != "null":
            raise ValueError("on_bad must be 'raise' or 'null'")
        out = out.withColumn(c, parsed)
    return out


def indicator_file_name(stem: str, lo: int, hi: int) -> str:
    return f"{stem}_{label_of(lo)}_{label_of(hi)}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, replacing earlier output; text written as is."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


# Marks a quoted empty field while reading, so an empty-text value comes
# back as '' and only a missing field becomes null.
_EMPTY_MARK = "\u0000"


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a file written by :func:`write_csv` with its schema.

    Spark's reader would turn both a missing field and a quoted empty one
    (``""``) into null; reading the latter as a mark keeps empty text and
    null apart.
    """
    df = (spark.read.option("header", True).option("enforceSchema", False)
          .option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True)
          .option("emptyValue", _EMPTY_MARK)
          .schema(schema).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def write_indicator_csv(df: DataFrame, out_dir: str, stem: str, lo: int, hi: int) -> str:
    """Write an indicator as ``<out_dir>/<stem>_<lo label>_<hi label>``."""
    path = f"{out_dir.rstrip('/')}/{indicator_file_name(stem, lo, hi)}"
    write_csv(df, path)
    return path

"""Jobs whose extract arrives as a headed CSV file instead of Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from personyear.functions.dates import TIMESTAMP_FORMATS, resolve_formats
from personyear.plans.indicator_jobs import publish_indicator
from personyear.plans.outcomes import DOMESTIC_VIOLENCE, Outcome, prepare
from personyear.sources.csv_io import CSV_NULL_TOKENS, parse_timestamp_columns, read_csv_columns

VICTIM_COLUMNS = ["ppn", "Event_Reported_date", "Incident_Category"]


def load_victim_reports_csv(spark: SparkSession, path: str,
                            date_format: str | None = None, on_bad: str = "raise",
                            null_tokens: tuple[str, ...] = CSV_NULL_TOKENS,
                            multiline: bool = True) -> DataFrame:
    """The three indicator columns of a victim report CSV, selected by
    header name (a missing one is an error naming it), ``null_tokens``
    mapped to null (pass ``("",)`` to keep text such as 'NA') and the date
    parsed with the column's best-fitting format."""
    df = read_csv_columns(spark, path, VICTIM_COLUMNS, null_tokens, multiline)
    return parse_timestamp_columns(df, ["Event_Reported_date"], date_format, on_bad)


def indicator_from_csv(spark: SparkSession, csv_path: str, out_dir: str, outcome: Outcome,
                       date_format: str | None = None, multiline: bool = True) -> DataFrame:
    """An indicator job file to file: CSV extract in; indicator CSV and the
    rows set aside out.  Returns the written file read back.  Another window
    is ``outcome.window(first, last)``.  ``multiline=False`` lets a large file
    without line breaks in its fields be read by many tasks."""
    ex = outcome.extract
    dates = [c for c in (ex.start_col, ex.end_col) if c]
    category = ["Incident_Category"] if outcome.category else []
    rows = read_csv_columns(spark, csv_path, [ex.person_col, *dates, *category], multiline=multiline)
    if ex.text_dates:  # parsed later, with a status per value; they are days, so a time is cut off
        date_format = resolve_formats(rows, dates, date_format, TIMESTAMP_FORMATS)
    else:
        rows, date_format = parse_timestamp_columns(rows, dates, date_format), None
    return publish_indicator(spark, prepare(rows, outcome, date_format), out_dir).indicator


def domestic_violence_indicator_from_csv(spark: SparkSession, csv_path: str, out_dir: str,
                                         date_format: str | None = None, multiline: bool = True) -> DataFrame:
    """The domestic violence job file to file."""
    return indicator_from_csv(spark, csv_path, out_dir, DOMESTIC_VIOLENCE, date_format, multiline)

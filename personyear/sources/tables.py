"""The four administrative extracts and how to read them.

Each extract is a Parquet table named after it inside one folder.  Readers
select only the columns a job needs, so the scan's ``ReadSchema`` stays
narrow; filters written on raw columns are pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

VICTIM_REPORTS = "victim_reports"
HOMELESS_SUPPORT = "homeless_support"
JJ_ADMISSIONS = "jj_admissions"
SCHOOL_SUSPENSIONS = "school_suspensions"


@dataclass(frozen=True)
class Extract:
    """Column roles of one extract."""

    name: str
    id_col: str
    person_col: str
    start_col: str
    end_col: str | None = None
    text_dates: bool = False
    ingested_col: str = "ingested_at"


EXTRACTS = {
    VICTIM_REPORTS: Extract(VICTIM_REPORTS, "report_id", "ppn", "Event_Reported_date"),
    HOMELESS_SUPPORT: Extract(HOMELESS_SUPPORT, "support_period_id", "ppn",
                              "Initial_SP_Start", "Latest_SP_Finished"),
    JJ_ADMISSIONS: Extract(JJ_ADMISSIONS, "admission_id", "PPN",
                           "AdmissionDate", "DischargeDate"),
    SCHOOL_SUSPENSIONS: Extract(SCHOOL_SUSPENSIONS, "suspension_id", "ppn",
                                "SUSPENSION_FROM_DATE", "SUSPENSION_TO_DATE", text_dates=True),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one extract from ``tables_dir``, optionally only some columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def delivery(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Names what a stream over an extract reads: a folder by its path, as
    files are added to it; a single file also by its length and modification
    time, as the next delivery replaces it under the same name."""
    path = table_path(tables_dir, name)
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return f"{path}:{status.getLen()}:{status.getModificationTime()}" if status.isFile() else path

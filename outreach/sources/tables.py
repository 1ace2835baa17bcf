"""Reading the outreach tables from a base folder.

Each table is stored as Parquet under `<base>/<name>.parquet`. Jobs select only the
columns they use, so Catalyst prunes the scan to those columns and pushes filters down.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TELECOM_PORTFOLIO = "portfolio"
AUTO_PORTFOLIO = "auto_portfolio"
RETAIL_PORTFOLIO = "retail_portfolio"
ASSIGNMENT_RAW = "assignment_raw"
CALL_LOG = "call_log"
SEND_LOG = "send_log"
DIRECTORY = "directory"
AGENT_LOGINS = "agent_logins"
PAYMENTS = "payments"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def landed_by(rows: DataFrame, moment: datetime | None) -> DataFrame:
    """The rows of files that had landed by `moment`; all rows without one."""
    if moment is None:
        return rows
    return rows.where(F.col("file_time") <= F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))

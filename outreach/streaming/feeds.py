"""Streaming jobs over landing folders of dialer exports and campaign send logs.

Files land in a folder in any order, possibly days late and repeating earlier calls. The
file source records every processed file in the query's checkpoint, so a restarted query
resumes where it stopped and no file is counted twice. What a batch adds is stored in a
`MergedTable`, so calls and sends that come back months later still count once, and no state grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from outreach import rules
from outreach.functions import dates as dt
from outreach.plans import feedback as fb
from outreach.sources.versions import publish
from outreach.streaming.merged_table import MergedTable

CALL_LOG_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("file_time", TimestampNTZType())]
    + [StructField(c, StringType()) for c in fb.CALL_COLUMNS]
)
SEND_LOG_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("file_time", TimestampNTZType())]
    + [StructField(c, StringType()) for c in fb.SEND_COLUMNS if c not in ("file_name", "file_time")]
)


def read_landing(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_batches(rows: DataFrame, checkpoint: str, take: Callable[[DataFrame, int], None], available_now: bool = True):
    """Hand each micro-batch with its number to `take`. A batch that failed comes again under its number."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- distinct calls


def distinct_calls_table(path: str) -> MergedTable:
    """Per distinct call, its first delivery and how many rows held it."""
    delivery = StructType([StructField("file_time", TimestampNTZType()), StructField("file_name", StringType())])
    schema = StructType([CALL_LOG_SCHEMA[c] for c in fb.CALL_COLUMNS]
                        + [StructField("first", delivery), StructField("copies", LongType())])
    return MergedTable(path, schema, {"first": F.min("first"), "copies": F.sum("copies")})


def ingest_call_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      files_per_batch: int | None = None):
    """Process every landed dialer file not yet seen and update the distinct-call table."""
    table = distinct_calls_table(table_path)
    calls = read_landing(spark, landing, CALL_LOG_SCHEMA, files_per_batch)
    rows = calls.select(*fb.CALL_COLUMNS, F.struct("file_time", "file_name").alias("first"), F.lit(1).cast("long").alias("copies"))
    return run_batches(rows, checkpoint, table.add)


def read_distinct_calls(spark: SparkSession, table_path: str) -> DataFrame:
    return distinct_calls_table(table_path).read(spark).select(
        *fb.CALL_COLUMNS, F.col("first.file_name").alias("first_file"), F.col("first.file_time").alias("first_seen"), "copies")


# ---------------------------------------------------------------- touch counts


def touch_rows(sends: DataFrame, calls: DataFrame, *keep: str) -> DataFrame:
    """Per touch: (Recurso, Cuenta_Real, other account, stage, *keep), the rows every touch count
    aggregates; works on batch and streaming inputs alike."""
    def stage_or_zero(c):
        return F.when(F.coalesce(F.trim(c) == "", F.lit(True)), F.lit("0")).otherwise(c)

    sms = sends.where(F.col("file_name").startswith("SMS/") & F.col("file_name").endswith(".csv")).select(
        F.lit("Mensajeria").alias("Recurso"),
        F.coalesce(F.when(F.trim("Cuenta") != "", F.trim("Cuenta")), F.lit("0")).alias("Cuenta_Real"),
        F.col("Cuenta_Next").alias("other"), stage_or_zero(F.col("Edad_Mora")).alias("stage"), *keep)
    email_acct = F.trim("Cuenta")
    email = sends.where(F.col("file_name").startswith("EMAIL/") & email_acct.isNotNull()
                        & ~email_acct.isin("", "0")).select(
        F.lit("EMAIL").alias("Recurso"), email_acct.alias("Cuenta_Real"), email_acct.alias("other"),
        stage_or_zero(F.col("Edad_Mora")).alias("stage"), *keep)
    bot_stage = F.coalesce(F.col("Edad_de_Mora"), F.col("NOMBRE_CAMPANA"), F.col("Edad_Mora"))
    bot = sends.where(F.col("file_name").startswith("BOT/")).select(
        F.lit("BOT").alias("Recurso"), F.trim("Cuenta_Next").alias("Cuenta_Real"), F.col("Cuenta").alias("other"),
        stage_or_zero(bot_stage).alias("stage"), *keep)
    acct = F.translate(F.col("source_id"), "-", "")
    ivr = calls.where(F.col("status").isin(*rules.TOUCH_CODES)).select(
        F.lit("IVR").alias("Recurso"), acct.alias("Cuenta_Real"), acct.alias("other"),
        stage_or_zero(F.col("first_name")).alias("stage"), *keep)
    return sms.unionByName(email).unionByName(bot).unionByName(ivr)


def merge_touch_counts(rows: DataFrame) -> DataFrame:
    """Touch rows or counts of several files as one count per channel and account."""
    return touch_counts_table("").merged(rows)


def touch_counts_table(path: str) -> MergedTable:
    texts = [StructField(c, StringType()) for c in ("Recurso", "Cuenta_Real", "other", "stage")]
    return MergedTable(path, StructType([*texts, StructField("Cantidad", LongType())]),
                       {"other": F.min("other"), "stage": F.min("stage"), "Cantidad": F.sum("Cantidad")})


def stream_touch_counts(spark: SparkSession, call_landing: str, send_landing: str, table_path: str,
                        checkpoint: str, files_per_batch: int | None = None):
    """Keep per-account touch counts of every channel current as call and send files land."""
    calls = read_landing(spark, call_landing, CALL_LOG_SCHEMA, files_per_batch)
    sends = read_landing(spark, send_landing, SEND_LOG_SCHEMA, files_per_batch)
    rows = touch_rows(sends, calls).withColumn("Cantidad", F.lit(1).cast("long"))
    return run_batches(rows, checkpoint, touch_counts_table(table_path).add)


def read_touch_counts(spark: SparkSession, table_path: str) -> DataFrame:
    counts = touch_counts_table(table_path).read(spark)
    return counts.withColumnsRenamed({"other": "Cuenta_Sin_Punto", "stage": "Marca"}).select(*fb.TOUCH_COLUMNS)


# ---------------------------------------------------------------- daily totals with lateness


def daily_touch_events(sends: DataFrame, calls: DataFrame, lateness_days: int) -> DataFrame:
    """Touch events with their day, channel and whether they arrived late.

    An event is late when its file landed more than `lateness_days` after the end of its day;
    the test reads only the event's own columns, so any processing order gives the same split.
    """
    ivr = calls.where(F.col("status").isin(*rules.TOUCH_CODES)).select(
        F.to_date(dt.call_time("last_local_call_time")).alias("day"), F.lit("IVR").alias("channel"),
        "file_name", "file_time")
    send = sends.select(dt.parse_dmy_date("Fecha_Envio").alias("day"),
                        F.substring_index("file_name", "/", 1).alias("channel"), "file_name", "file_time")
    events = ivr.unionByName(send).where(F.col("day").isNotNull())
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    deadline = day_end + F.make_dt_interval(F.lit(lateness_days))
    return events.withColumn("late", F.col("file_time") > deadline)


def daily_totals_table(path: str) -> MergedTable:
    """On-time and late events of each day and channel; `seen` is when their latest file landed."""
    schema = StructType([StructField("day", DateType()), StructField("channel", StringType()), StructField("touches", LongType()),
                         StructField("late_events", LongType()), StructField("seen", TimestampNTZType())])
    return MergedTable(path, schema, {"touches": F.sum("touches"), "late_events": F.sum("late_events"), "seen": F.max("seen")})


def stream_daily_touches(spark: SparkSession, call_landing: str, send_landing: str, table_path: str,
                         late_path: str, checkpoint: str, lateness_days: int = 7,
                         files_per_batch: int | None = None):
    """Daily on-time touch totals per channel, with late events set aside in `late_path`."""
    calls = read_landing(spark, call_landing, CALL_LOG_SCHEMA, files_per_batch)
    sends = read_landing(spark, send_landing, SEND_LOG_SCHEMA, files_per_batch)
    events = daily_touch_events(sends, calls, lateness_days)
    late = (events.where("late").writeStream.format("parquet").option("path", late_path)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/late").trigger(availableNow=True).start())
    late.awaitTermination()
    rows = events.select("day", "channel", (~F.col("late")).cast("long").alias("touches"),
                         F.col("late").cast("long").alias("late_events"), F.col("file_time").alias("seen"))
    return late, run_batches(rows, f"{checkpoint.rstrip('/')}/totals", daily_totals_table(table_path).add)


def closed_days(totals: DataFrame, lateness_days: int, ended: bool = False) -> DataFrame:
    """One row per (day, channel) with on-time events, of the days whose lateness allowance has passed.

    The time that has passed is read from the files: it is when the latest one landed. Once the feeds have
    `ended`, every day is closed.
    """
    latest = totals.agg(F.max("seen")).first()[0]
    deadline = F.date_add(F.col("day"), 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(lateness_days))
    closed = F.lit(True) if ended else deadline < F.lit(latest).cast("timestamp_ntz")
    return totals.where((F.col("touches") > 0) & closed).select("day", "channel", "touches", "late_events")


def publish_closed_days(spark: SparkSession, table_path: str, published_root: str, lateness_days: int = 7,
                        ended: bool = False) -> int:
    """Publish the totals of all closed days; the others wait for a later call."""
    return publish(closed_days(daily_totals_table(table_path).read(spark), lateness_days, ended), published_root)

"""Streaming jobs over landed result files.

Every job reads result files from a landing folder with the declared raw schema and keeps
its progress in a checkpoint folder, so a restarted query resumes exactly after the last
committed batch: file sinks commit each batch once, and table sinks written from
``foreachBatch`` replace a whole table per batch, which makes a replayed batch harmless.

Stateful steps keep their state in the checkpoint: the whole-row distinct of cleaning
spans all batches, and running counts are streaming aggregations. Large deployments
should run them with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pacebook import schemas
from pacebook.operators import aggregates, cleaning, qualification, staging
from pacebook.operators.quality import edition_dates, utc_date
from pacebook.functions.text import lenient_int, trim_blank
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import bounded_broadcast, write_table

LANDED_COLUMNS = staging.RESULT_COLUMNS + ("source_file", "ingested_at")


def landed_results(spark: SparkSession, landing_dir: str, file_pattern: str = "*.parquet",
                   max_files_per_batch: int | None = None) -> DataFrame:
    """Result files arriving in ``landing_dir`` as a stream, with the raw schema."""
    reader = (spark.readStream.schema(schemas.RAW_RESULTS)
              .option("pathGlobFilter", file_pattern))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    return reader.parquet(landing_dir)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The results table at ``path``, a single file or a folder of files, as a stream with the raw schema."""
    folder, _, name = path.rstrip("/").rpartition("/")
    # Streams read folders and patterns only; as a pattern, the name stands for either form of the table.
    return spark.readStream.schema(schemas.RAW_RESULTS).parquet(f"{folder}/{{{name}}}")


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_stream(results: DataFrame) -> DataFrame:
    """Staged columns (trimmed, blanks NULL) plus source_file and ingested_at."""
    return staging.stage_columns(results, LANDED_COLUMNS)


def start_ingest(results: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append every landed row, staged, to a Parquet table; exactly once per row."""
    return _start(stage_stream(results).writeStream.format("parquet").outputMode("append")
                  .option("path", out_dir), checkpoint, available_now)


def judged_stream(results: DataFrame, clean_races: DataFrame, clean_standards: DataFrame,
                  lower_fence: float, upper_fence: float, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Landed rows staged, made distinct across all batches, cleaned with fixed fences and
    judged against the static calendar and standards (both broadcast)."""
    staged = staging.stage_columns(results, staging.RESULT_COLUMNS)
    distinct = staged.dropDuplicates(list(staging.RESULT_COLUMNS))
    clean = cleaning.clean_results_with_fences(distinct, lower_fence, upper_fence, rules)
    joined = qualification.attach_races(clean, clean_races, rules)
    return qualification.judge(joined, clean_standards, rules)


def start_judging(judged: DataFrame, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append judged rows to the qualified table."""
    return _start(judged.writeStream.format("parquet").outputMode("append").option("path", out_dir),
                  checkpoint, available_now)


def start_running_counts(judged: DataFrame, table_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Counts per year and era, rewritten whole after every batch from the aggregation
    state kept in the checkpoint."""
    counts = aggregates.qualifier_counts(judged, ("year", "new_standard"))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table_dir)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(replace_table),
                  checkpoint, available_now)


def arrival_counts(results: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Rows and distinct result ids landed per UTC day and trimmed race, emitted once the
    watermark on ingested_at has passed the end of the day.

    Two chained aggregations: per (day, race, result_id) first, then per (day, race), so
    the distinct count is a count of rows of the first aggregation.
    """
    keyed = (results.withWatermark("ingested_at", lateness)
             .select(F.window("ingested_at", "1 day").alias("day"),
                     trim_blank("race").alias("race"), "result_id"))
    per_id = keyed.groupBy("day", "race", "result_id").agg(F.count(F.lit(1)).alias("landed"))
    per_day = per_id.groupBy(F.window(F.window_time("day"), "1 day").alias("day"), "race").agg(
        F.sum("landed").cast("long").alias("landed"), F.count(F.lit(1)).alias("result_ids"))
    return per_day.select(utc_date(F.col("day.start")).alias("arrival_date"), "race", "landed",
                          "result_ids")


def start_arrival_counts(results: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True, lateness: str = "1 day") -> StreamingQuery:
    """Append each completed day's arrival counts to a Parquet table."""
    return _start(arrival_counts(results, lateness).writeStream.format("parquet")
                  .outputMode("append").option("path", out_dir), checkpoint, available_now)


class LateRows(RuntimeError):
    """Rows landed after the watermark had passed their day, so the stream left them out."""


def await_complete_counts(query: StreamingQuery, check_seconds: float = 5.0) -> None:
    """Wait for a stream with a watermark to end; raise :class:`LateRows` as soon as a batch
    reports dropped rows. Progress is read often, as Spark keeps only the newest reports."""
    ended = False
    while not ended:
        ended = query.awaitTermination(check_seconds)
        late = sum(state.numRowsDroppedByWatermark for batch in query.recentProgress
                   for state in batch.stateOperators)
        if late:
            query.stop()
            raise LateRows(f"{late} groups of rows landed too late to be counted; count their days again in batch, "
                           "or allow more lateness")


def open_day_counts(raw_results: DataFrame, after: object) -> DataFrame:
    """Arrival counts, computed in batch, for days later than ``after`` (all days when it
    is None): the days a stream has not closed yet."""
    day = utc_date(F.col("ingested_at"))
    rows = raw_results.where(day > F.lit(after)) if after is not None else raw_results
    return (rows.groupBy(day.alias("arrival_date"), trim_blank("race").alias("race"))
            .agg(F.count(F.lit(1)).alias("landed"), F.count_distinct("result_id").alias("result_ids")))


def late_alerts(results: DataFrame, clean_races: DataFrame, late_days: int = 30,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Landed rows of dated editions that arrive more than ``late_days`` after race day."""
    dates = bounded_broadcast(edition_dates(clean_races), rules.broadcast_max_rows)
    keyed = results.select("result_id", trim_blank("race").alias("race"),
                           lenient_int("year").alias("year"), "ingested_at")
    return (keyed.join(dates, ["race", "year"], "inner")
            .withColumn("lag_days", F.datediff(utc_date(F.col("ingested_at")), F.col("race_date")))
            .where(F.col("lag_days") > F.lit(late_days))
            .select("result_id", "race", "year", "race_date", "ingested_at", "lag_days"))


def start_late_alerts(alerts: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append alerts to an alert table."""
    return _start(alerts.writeStream.format("parquet").outputMode("append").option("path", out_dir),
                  checkpoint, available_now)

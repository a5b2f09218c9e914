"""Staging of results, calendar and standards that arrive as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacebook.operators import staging
from pacebook.schemas import RAW_SCHEMAS
from pacebook.sources.tables import csv_scan, csv_sink

STAGERS = {
    "runner_results": staging.stage_results,
    "race_calendar": staging.stage_races,
    "qualifying_standards": staging.stage_standards,
}


def stage_csv_files(spark: SparkSession, landed: str, staged: str) -> dict[str, DataFrame]:
    """Stage ``<landed>/<table>.csv`` to ``<staged>/<table>.csv`` for each raw table, both headed;
    return the staged tables, read back. Columns are found by their names in the header.

    A landed file is read by one task, however large it is; its rows are dealt out before staging.
    """
    tables = {}
    for name, stage in STAGERS.items():
        raw = csv_scan(spark, f"{landed}/{name}.csv")
        dealt = raw.select(*RAW_SCHEMAS[name].names).hint("rebalance")
        rows = stage(dealt.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[name]]))
        csv_sink(rows, f"{staged}/{name}.csv")
        back = csv_scan(spark, f"{staged}/{name}.csv")
        # NULL is written as an empty value.
        tables[name] = back.select(*[F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in rows.schema])
    return tables

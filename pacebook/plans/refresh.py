"""The daily refresh: curation, then analytics on the curated qualified results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pacebook.plans.analytics import build_analytics
from pacebook.plans.curated import build_curated
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import RawTables

WRITTEN_SCHEMA = StructType([StructField("table_name", StringType()),
                             StructField("row_count", LongType())])

# Curated tables as the refresh reports them.
CURATED_REPORT_NAMES = {
    "staged_results": "staged_results", "staged_races": "staged_races",
    "staged_standards": "staged_standards", "clean_results": "clean_results",
    "clean_races": "clean_races", "clean_standards": "clean_standards",
    "race_results": "race_results", "qualified_results": "qualified_results",
}


def daily_refresh(spark: SparkSession, raw: RawTables, root: str,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuild every curated table, then every analytics table, and list what was written.

    Analytics starts only after curation returned, and reads the committed qualified
    table, never the lineage of the raw inputs. Row counts come from the written tables.
    """
    curated = build_curated(spark, raw, f"{root}/curated", rules)
    analytics = build_analytics(spark, curated.tables.qualified_results, f"{root}/analytics", rules)
    written = {name: getattr(curated.tables, field) for name, field in CURATED_REPORT_NAMES.items()}
    written.update(analytics)
    rows = [(name, int(df.count())) for name, df in written.items()]
    return spark.createDataFrame(rows, WRITTEN_SCHEMA)

"""Analytics: judged results -> qualifier aggregates, report tables and model tables.

The five-key cells are the only aggregate that reads the judged results. They are written
once and read back, and every other aggregate, report and the model are computed from that
small table, so the results are scanned once per run instead of once per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacebook import schemas
from pacebook.operators import aggregates, modeling, reports
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import read_table, write_table

# Output table -> partition columns.
ANALYTICS_PARTITIONS = {
    "qualifier_cells": (),
    "qualifiers_by_year": (),
    "qualifiers_by_age_gender": ("gender",),
    "qualifiers_by_race": (),
    "report_year": (),
    "report_age_gender": (),
    "report_large_races": (),
    "report_rate_grid": (),
    "glm_coefficients": (),
    "glm_fit_stats": (),
}


def build_analytics(spark: SparkSession, qualified: DataFrame, root: str,
                    rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Write the four aggregates, four reports and two model tables under ``root``.

    Returns every written table read back, keyed by table name.
    """
    out: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}"
        write_table(df, path, ANALYTICS_PARTITIONS[name])
        out[name] = spark.read.parquet(path).select(*df.columns)
        return out[name]

    cells_path = f"{root}/qualifier_cells"
    write_table(aggregates.qualifier_cells(qualified), cells_path)
    cells = read_table(spark, cells_path, schemas.QUALIFIER_CELLS)
    out["qualifier_cells"] = cells

    by_year = save("qualifiers_by_year", aggregates.qualifiers_by_year(cells))
    by_age_gender = save("qualifiers_by_age_gender", aggregates.qualifiers_by_age_gender(cells))
    by_race = save("qualifiers_by_race", aggregates.qualifiers_by_race(cells))
    save("report_year", reports.report_year(by_year, rules))
    save("report_age_gender", reports.report_age_gender(by_age_gender, rules))
    save("report_large_races", reports.report_large_races(by_race, rules))
    save("report_rate_grid", reports.report_rate_grid(cells, rules))
    model = modeling.fit_qualification_model(cells)
    save("glm_coefficients", modeling.glm_coefficients(spark, model))
    save("glm_fit_stats", modeling.glm_fit_stats(spark, model))
    return out

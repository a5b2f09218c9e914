"""Audits of the cleaning: NULL profiles, a profile of rejected rows, step counts, fence
outliers, cast failures and a preview. Each audit is one aggregation pass; several counts
are fused into a single ``agg`` instead of one action per count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pacebook.functions.text import lenient_date, lenient_int, trim_blank
from pacebook.operators.cleaning import fence_values


def _unpivot_counts(one_row: DataFrame, names: list[str], value: str) -> DataFrame:
    """Turn a one-row frame of per-column counts into (column_name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("long").alias(value))
                      for n in names])
    return one_row.select(F.inline(pairs))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, from one aggregation; 0 when empty."""
    cols = df.columns
    one_row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot_counts(one_row, cols, "null_count")


def null_profile(df: DataFrame, table_name: str, stage: str) -> DataFrame:
    """null_counts labelled with a table name and a stage."""
    return null_counts(df).select(F.lit(table_name).alias("table_name"), F.lit(stage).alias("stage"),
                                  "column_name", "null_count")


# A decimal number as text: optional sign, digits with an optional fraction, or a fraction.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def describe_columns(df: DataFrame) -> DataFrame:
    """Per column: non-NULL count, mean and sample stddev of the values that read as
    decimal numbers, and the least and greatest value (numeric for number columns,
    code-point order for text), shown as text. One aggregation pass for all columns."""
    aggs: list[Column] = []
    names = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, NumericType):
            num = c.cast("double")
        else:
            num = F.when(trim_blank(c).rlike(_DECIMAL), trim_blank(c).try_cast("double"))
        names.append(f.name)
        aggs += [
            F.count(c).alias(f"{f.name}__n"),
            F.avg(num).alias(f"{f.name}__mean"),
            F.stddev_samp(num).alias(f"{f.name}__sd"),
            F.min(c).cast("string").alias(f"{f.name}__min"),
            F.max(c).cast("string").alias(f"{f.name}__max"),
        ]
    one_row = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__n").cast("long").alias("non_null"),
                 F.col(f"{n}__mean").alias("mean"), F.col(f"{n}__sd").alias("stddev"),
                 F.col(f"{n}__min").alias("min_value"), F.col(f"{n}__max").alias("max_value"))
        for n in names])
    return one_row.select(F.inline(rows))


def step_counts(totals: dict[str, DataFrame]) -> DataFrame:
    """(table_name, step, step_order, row_count) from one row of totals per table, whose columns
    are the table's steps in order."""
    parts = [
        row.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(step).alias("step"), F.lit(n).alias("step_order"),
                     F.col(step).alias("row_count"))
            for n, step in enumerate(row.columns, start=1)])))
        for table, row in totals.items()]
    return reduce(DataFrame.unionByName, parts)


def repeat_totals(staged: DataFrame) -> DataFrame:
    """Rows of a staged table and its distinct rows, from one grouping."""
    return staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_copies")).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("staged"), F.count(F.lit(1)).alias("distinct"))


def outlier_counts(parsed: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows strictly below, strictly above and exactly on a fence, and NULL finishes.

    ``parsed`` holds the rows the fences were computed over (NULL finishes included).
    All zeros when there are no fences.
    """
    lower, upper = fence_values(fences)
    f = F.col("finish")
    return parsed.agg(
        F.count_if(f < lower).alias("below"),
        F.count_if(f > upper).alias("above"),
        F.count_if((f == lower) | (f == upper)).alias("on_fence"),
        F.count_if(f.isNull()).alias("null_finish"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows (10 to 100) by result_id, ties by the other columns, NULL first."""
    if not 10 <= n <= 100:
        raise ValueError("preview size must be between 10 and 100")
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def cast_failures(raw_results: DataFrame, raw_races: DataFrame, raw_standards: DataFrame) -> DataFrame:
    """Values present after trimming whose lenient parse is NULL, per column needing a cast."""
    checks = [
        ("runner_results", raw_results, [("year", lenient_int), ("age", lenient_int),
                                         ("finish", lenient_int)]),
        ("race_calendar", raw_races, [("year", lenient_int), ("race_date", lenient_date),
                                      ("finishers", lenient_int)]),
        ("qualifying_standards", raw_standards, [("limit_2020", lenient_int),
                                                 ("limit_2026", lenient_int)]),
    ]
    parts = []
    for table, df, cols in checks:
        aggs = []
        for name, parse in cols:
            present = trim_blank(name).isNotNull()
            aggs += [F.count_if(present).alias(f"{name}__p"),
                     F.count_if(present & parse(name).isNull()).alias(f"{name}__u")]
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                                  F.col(f"{name}__p").alias("present"),
                                  F.col(f"{name}__u").alias("unparsable"))
                         for name, _ in cols])
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

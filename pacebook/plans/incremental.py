"""Recurring refresh of the judged results and the qualifier cells from newly landed rows only.

A :class:`ResultStore` keeps its tables in one folder:

- ``latest``: the newest delivered version of every result id, as raw text;
- ``judged``: its judgement, for results that pass all cleaning rules but the fences;
- ``finishes``: how often each finish time occurs, from which exact quartiles follow;
- ``cells``: the qualifier cells by year;
- ``log``: a row per finished batch, with its counts and the names of the files that hold the tables after it.

``latest`` and ``judged`` grow by a layer a batch, with the ids that the batch brought alone: their newest versions,
and the judgements that came and went with them. Of earlier layers a batch reads the ids, and whole rows only of ids that
were sent again. ``latest`` is also cut into buckets by a hash of the result id, so that a small batch reads few
of them. When the fences move, no result is written again: they are applied on reading, and the cells of
results between the old and the new fences change sides. Files are never overwritten, and a batch counts from the
moment that its row is in the log. A run that was stopped anywhere therefore goes on with the first batch that the log lacks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType,
)

from pacebook import schemas
from pacebook.functions.text import lenient_date, trim_blank
from pacebook.operators import aggregates, cleaning, qualification
from pacebook.rules import DEFAULT_RULES, Rules
from pacebook.sources.tables import bounded_broadcast, is_committed, work_root

LATEST = StructType(list(schemas.STAGED_RESULTS.fields) + [
    StructField("source_file", StringType()), StructField("ingested_at", TimestampType())])
#: A layer of ``latest``: also how many rows the batch brought of an id, whether there were others before, and,
#: if the batch changed the id's newest version, the one before.
MERGED = StructType([
    *LATEST, StructField("landed", LongType()), StructField("known", BooleanType()), StructField("changed", BooleanType()),
    StructField("old", StructType([f for f in LATEST if f.name != "result_id"]))])
#: A layer of ``judged``, in a folder each for judgements that came and that went.
JUDGED = StructType([*schemas.QUALIFIED_RESULTS, StructField("batch", LongType())])
FINISHES = StructType([StructField("finish", IntegerType()), StructField("n", LongType())])
LOG = StructType(
    [StructField(name, LongType()) for name in ("batch", "landed_rows", "new_ids", "resent_ids", "curated_rows", "qualified_rows")]
    + [StructField(name, DoubleType()) for name in ("lower_fence", "upper_fence")]
    + [StructField("latest", MapType(IntegerType(), ArrayType(StringType()))), StructField("judged", ArrayType(StringType())),
       StructField("cells", MapType(StringType(), StringType())), StructField("finishes", StringType())])


class Batch(NamedTuple):
    """A row of the log."""

    batch: int
    landed_rows: int
    new_ids: int
    resent_ids: int
    curated_rows: int
    qualified_rows: int
    lower_fence: float | None
    upper_fence: float | None
    latest: dict[int, list[str]]
    judged: list[str]
    cells: dict[str, str]
    finishes: str


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per result id: greatest ingested_at, then greatest (source_file, year, race,
    gender, age, age_group, finish) as raw text with NULL lowest, then smallest athlete_id.

    Rows of the batch are ``fresh``. The other columns are those of ``MERGED``.
    """
    # Equal up to the country, rows take the greatest.
    version = F.struct("ingested_at", "source_file", "year", "race", "gender", "age", "age_group", "finish",
                       (-F.col("athlete_id")).alias("neg_athlete"), "country")
    others = [f for f in LATEST.names if f != "result_id"]

    def fields(v: str) -> list[Column]:
        return [(-F.col(f"{v}.neg_athlete") if c == "athlete_id" else F.col(f"{v}.{c}")).alias(c) for c in others]

    # Dealt out first, rows are sorted once instead of before and after the shuffle.
    merged = (versions.repartition("result_id").groupBy("part", "result_id")
              .agg(F.max(version).alias("v"), F.max(F.when(~F.col("fresh"), version)).alias("o"), F.count_if("fresh").alias("landed")))
    known, changed = F.col("o").isNotNull(), ~F.col("o").eqNullSafe(F.col("v"))
    return merged.select("part", "result_id", *fields("v"), "landed", known.alias("known"), changed.alias("changed"),
                         F.when(known & changed, F.struct(*fields("o"))).alias("old"))


def staged_versions(latest: DataFrame) -> DataFrame:
    """Raw versions as staged results: trimmed text, blanks NULL."""
    text = {f.name for f in schemas.STAGED_RESULTS if f.dataType == StringType()}
    return latest.select(*[trim_blank(c).alias(c) if c in text else F.col(c) for c in schemas.STAGED_RESULTS.names])


class ResultStore:
    """Judged results and qualifier cells in ``root``, kept up to date batch by batch.

    ``races`` and ``standards`` are the clean calendar and standards. ``buckets`` is fixed by the first
    batch's caller for good; it does not limit how many tasks share the work.
    """

    def __init__(self, spark: SparkSession, root: str, races: DataFrame, standards: DataFrame,
                 rules: Rules = DEFAULT_RULES, buckets: int = 64):
        work_root(spark)
        self.spark, self.root, self.rules, self.buckets = spark, root.rstrip("/"), rules, buckets
        # Every batch joins them. Dates are read here, once an edition instead of once a result.
        self.races, self.standards = races.withColumn("race_date", lenient_date("race_date")).checkpoint(), standards.checkpoint()
        last = self.log().orderBy(F.desc("batch")).first() if is_committed(spark, f"{self.root}/log") else None
        self.state = Batch(*last) if last else Batch(-1, 0, 0, 0, 0, 0, None, None, {}, [], {}, "")

    def log(self) -> DataFrame:
        """A row per finished batch."""
        return self.spark.read.schema(LOG).parquet(f"{self.root}/log")

    def qualified(self) -> DataFrame:
        """The judged results after the last batch."""
        came, went = (self._judgements(self.state.judged, kind) for kind in ("came", "went"))
        # A judgement holds until a later batch takes it back.
        ends = went.groupBy("result_id").agg(F.max("batch").alias("end")).checkpoint()
        ends = bounded_broadcast(ends, self.rules.broadcast_max_rows).withColumnRenamed("result_id", "ended")
        held = came.where(self._inside(self.state)).join(ends, (F.col("result_id") == F.col("ended")) & (F.col("batch") < F.col("end")), "left_anti")
        return held.select(*schemas.QUALIFIED_RESULTS.names)

    def cells(self) -> DataFrame:
        """The qualifier cells after the last batch."""
        return self._cells(self.state.cells)

    def aggregates(self) -> dict[str, DataFrame]:
        """All four qualifier aggregates after the last batch; the coarser three sum up the cells."""
        cells = self.cells()
        return {
            "qualifier_cells": cells, "qualifiers_by_year": aggregates.qualifiers_by_year(cells),
            "qualifiers_by_age_gender": aggregates.qualifiers_by_age_gender(cells),
            "qualifiers_by_race": aggregates.qualifiers_by_race(cells),
        }

    def refresh(self, batches: Iterable[tuple[int, DataFrame]]) -> None:
        """Apply raw batches by rising number; those up to the last one in the log are left out."""
        for number, raw in batches:
            if number > self.state.batch:
                self._apply(number, raw)

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in paths]) if paths else self._none(schema)

    def _versions(self, layers: dict[int, list[str]], buckets: Iterable[int]) -> DataFrame:
        return self._read([f"latest/{name}/part={k}" for k in buckets for name in layers.get(k, [])], MERGED)

    def _judgements(self, layers: list[str], kind: str) -> DataFrame:
        return self._read([f"judged/{name}/{kind}" for name in layers], JUDGED)

    def _cells(self, files: dict[str, str]) -> DataFrame:
        return self._read([f"cells/{name}/part={k}" for k, name in files.items()], schemas.QUALIFIER_CELLS)

    def _none(self, schema: StructType) -> DataFrame:
        """No rows; Spark drops what is joined or united with them from its plans."""
        return self.spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    def _inside(self, state: Batch) -> Column:
        if state.lower_fence is None:
            return F.lit(False)
        return (F.col("finish") > F.lit(state.lower_fence)) & (F.col("finish") < F.lit(state.upper_fence))

    def _finish_counts(self, versions: DataFrame, sign: int) -> DataFrame:
        parsed = cleaning.parse_result_numbers(cleaning.require_age_group(staged_versions(versions)))
        return parsed.where("finish IS NOT NULL").groupBy("finish").agg((F.count("*") * sign).alias("n"))

    def _judge(self, versions: DataFrame) -> DataFrame:
        # All cleaning rules but the fences.
        parsed = cleaning.parse_result_numbers(cleaning.require_age_group(staged_versions(versions)))
        clean = cleaning.apply_floor_and_genders(parsed, self.rules).select(*cleaning.CLEAN_RESULT_COLUMNS)
        return qualification.judge(qualification.attach_races(clean, self.races, self.rules), self.standards, self.rules)

    def _fences(self, counts: DataFrame) -> tuple[float | None, float | None]:
        """Exact quartiles and fences; the window runs over a row per distinct finish time, not per result."""
        counted = counts.withColumn("up_to", F.sum("n").over(Window.orderBy("finish"))).withColumn("all", F.sum("n").over(Window.partitionBy()))
        low, high = (F.min(F.when(F.col("up_to") >= F.lit(q) * F.col("all"), F.col("finish")))
                     for q in (self.rules.lower_quantile, self.rules.upper_quantile))
        q1, q3 = counted.agg(low, high).first()
        reach = None if q1 is None else self.rules.iqr_multiplier * (q3 - q1)
        return (None, None) if reach is None else (q1 - reach, q3 + reach)

    def _merge(self, raw: DataFrame, layers: dict[int, list[str]], name: str) -> list[int]:
        """Write the newest versions of the ids in ``raw`` as a layer; returns the buckets that it has."""
        bucket = F.pmod(F.xxhash64("result_id"), F.lit(self.buckets)).cast("int")
        touched = [r.part for r in raw.select(bucket.alias("part")).distinct().collect()]
        versions = raw.select(*LATEST.names, F.lit(True).alias("fresh"))
        earlier = self._versions(layers, touched)
        # Only ids are compared with all earlier ones; rows move if their id was sent again.
        again = earlier.select("result_id").join(raw.select("result_id"), "result_id", "left_semi").distinct().checkpoint()
        if not again.isEmpty():
            again = bounded_broadcast(again, self.rules.broadcast_max_rows)
            versions = versions.unionByName(earlier.join(again, "result_id", "left_semi").select(*LATEST.names, F.lit(False).alias("fresh")))
        newest_versions(versions.withColumn("part", bucket)).write.partitionBy("part").parquet(f"{self.root}/latest/{name}")
        return touched

    def _apply(self, number: int, raw: DataFrame) -> None:
        before, name = self.state, f"{number}-{uuid.uuid4().hex[:8]}"
        touched = self._merge(raw, before.latest, name)
        latest = before.latest | {k: [*before.latest.get(k, []), name] for k in touched}
        merged = self._versions({k: [name] for k in touched}, touched)
        landed, new_ids, resent_ids = merged.agg(F.coalesce(F.sum("landed"), F.lit(0)), F.count_if(~F.col("known")), F.count_if("known")).first()
        came = merged.where("changed").select(*LATEST.names)
        went = merged.where("old IS NOT NULL").select("result_id", "old.*") if resent_ids else self._none(LATEST)

        finishes = self._read([f"finishes/{before.finishes}"] if before.finishes else [], FINISHES)
        changed = finishes.unionByName(self._finish_counts(came, 1)).unionByName(self._finish_counts(went, -1))
        changed.groupBy("finish").agg(F.sum("n").alias("n")).where("n > 0").write.parquet(f"{self.root}/finishes/{name}")
        lower, upper = self._fences(self._read([f"finishes/{name}"], FINISHES))
        after = before._replace(lower_fence=lower, upper_fence=upper)

        for kind, versions in (("came", came), ("went", went)):
            self._judge(versions).withColumn("batch", F.lit(number).cast("long")).write.parquet(f"{self.root}/judged/{name}/{kind}")
        cells = self._changed_cells(before, after, name)
        self.state = after._replace(batch=number, latest=latest, judged=[*before.judged, name], cells=cells, finishes=name)
        total, qualified = self.cells().agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total_runners", "qualified_runners")]).first()
        self.state = self.state._replace(landed_rows=landed, new_ids=new_ids, resent_ids=resent_ids, curated_rows=total, qualified_rows=qualified)
        # One row in one file: the batch is in the log whole or not at all.
        self.spark.createDataFrame([self.state], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _changed_cells(self, before: Batch, after: Batch, name: str) -> dict[str, str]:
        """Write the years whose cells change, from the judgements that came and went and those that the fences let in or out."""
        was, now = self._inside(before), self._inside(after)
        parts = []
        for kind, sign in (("came", 1), ("went", -1)):
            parts.append(self._judgements([name], kind).where(now).withColumn("sign", F.lit(sign)))
            if before.judged and (before.lower_fence, before.upper_fence) != (after.lower_fence, after.upper_fence):
                parts.append(self._judgements(before.judged, kind).where(was != now).withColumn("sign", F.when(now, sign).otherwise(-sign)))
        delta = reduce(DataFrame.unionByName, parts).groupBy(*aggregates.CELL_KEYS).agg(
            F.sum("sign").alias("total_runners"), F.sum(F.when(F.col("qualified"), F.col("sign")).otherwise(0)).alias("qualified_runners"),
        ).where("total_runners <> 0 OR qualified_runners <> 0").checkpoint()
        part = F.coalesce(F.col("year").cast("string"), F.lit("none"))
        years = [r.part for r in delta.select(part.alias("part")).distinct().collect()]
        if not years:
            return before.cells
        old = self._cells({k: v for k, v in before.cells.items() if k in years})
        fresh = aggregates.resum(old.unionByName(delta), aggregates.CELL_KEYS).where("total_runners > 0")
        path = f"{self.root}/cells/{name}"
        fresh.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(path)
        written = self.spark.read.schema(StructType([StructField("part", StringType())])).parquet(path)
        return {k: v for k, v in before.cells.items() if k not in years} | {r.part: name for r in written.distinct().collect()}

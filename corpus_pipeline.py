"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the
columns of ``docs``. The folder holds the tables beside the documents. Document ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacebook.llm.decontamination import contained_items
from pacebook.llm.language import language_prototypes, least_scores, predicted_languages
from pacebook.llm.personal import without_personal_data
from pacebook.llm.queries import packed_texts
from pacebook.llm.similarity import similar_texts
from pacebook.llm.tables import corpus_table, kept, small_or_shuffled
from pacebook.sources.tables import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``."""
    return docs.join(small_or_shuffled(kept(rejected.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language the others are in.

    Languages and the scores their documents reach are learned from the rows with a ``lang``.
    Texts too short to judge stay. If no row has a ``lang``, or there is no such column, only null
    texts and those without letters are dropped.
    """
    columns = docs.columns
    docs = docs if "lang" in columns else docs.withColumn("lang", F.lit(None).cast("string"))
    found = kept(predicted_languages(docs, language_prototypes(docs, F.lit(True)), also=("lang",)))
    limit = F.lit(0.0)
    for n_trigrams, score in least_scores(found.where("lang IS NOT NULL")):
        limit = F.when(F.col("n_trigrams") >= n_trigrams, score).otherwise(limit)
    return _without(docs, found.where((F.col("n_trigrams") == 0) | (F.col("score") < limit))).select(*columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, similar_texts(docs).where("doc_id <> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, contained_items(docs, corpus_table(spark, folder, "benchmark")))


def masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the text."""
    masked = without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else masked


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048 tokens."""
    return packed_texts(docs)


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", masked_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs, root = corpus_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

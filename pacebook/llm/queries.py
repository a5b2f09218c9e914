"""One function of (spark, folder of the corpus tables) for each operator, with production parameters."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacebook.llm.chat import formatted_conversations, read_masked, read_turns
from pacebook.llm.decontamination import contained_items
from pacebook.llm.embeddings import near_duplicate_vectors
from pacebook.llm.language import language_prototypes, predicted_languages
from pacebook.llm.packing import packed
from pacebook.llm.personal import KINDS, personal_spans, span_list
from pacebook.llm.quality import fitted_quality, scored_quality
from pacebook.llm.repair import repaired_conversations
from pacebook.llm.repeats import without_repeats
from pacebook.llm.similarity import similar_texts
from pacebook.llm.tables import corpus_table, kept
from pacebook.llm.token_files import read_token_files, write_token_files
from pacebook.llm.tokens import token_pieces
from pacebook.llm.urls import Rule, judged_urls
from pacebook.sources.tables import new_run_dir

#: Hosts and paths that are decided before the vocabulary is asked.
URL_RULES = (
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each document."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles there."""
    return contained_items(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = corpus_table(spark, folder, "documents")
    prototypes = language_prototypes(docs, _fold("doc_id", 4) != 2)
    return predicted_languages(docs, prototypes).select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    fitted = fitted_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    return scored_quality(docs, fitted).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their addresses."""
    return judged_urls(corpus_table(spark, folder, "pages"), rules=URL_RULES)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives: sizes and hashes of turns and learned texts."""
    from hashlib import sha256

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for conv_id, text, starts, ends in zip(rows.conv_id, rows.formatted, rows.loss_starts, rows.loss_ends):
                turns, learned = read_turns(text), "".join(read_masked(text, starts, ends))
                made.append((
                    conv_id, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(learned), sha256(learned.encode()).hexdigest(), len(text),
                ))
            yield pd.DataFrame(made, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted_conversations(turns).mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each text lies in sequences of 2048 tokens; TOKENIZER_DIR names the default tokenizer's folder."""
    pieces = token_pieces(docs, tokenizer or _default_tokenizer(), capacity=2048)
    # Sorting by range reads its input twice, so tokenize before it.
    digests = kept(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed(digests, 2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packed_texts(corpus_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and positions."""
    spans = personal_spans(corpus_table(spark, folder, "documents"))
    kinds = F.col("known.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return spans.select(
        "doc_id", *counts, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("known", "learned"))).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of one label, and which of them to keep."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are near copies of each other by the words they share."""
    return similar_texts(corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur again."""
    return without_repeats(corpus_table(spark, folder, "documents"), with_bytes=False)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and say what these hold."""
    path = new_run_dir(spark, "tokens")
    write_token_files(corpus_table(spark, folder, "documents"), path, _default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that repair it, and a hash of the result."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")

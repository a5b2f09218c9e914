"""Languages of very short texts, and which documents the first stage of the pipeline keeps."""

import random

from corpus_pipeline import known_languages
from pacebook.llm.language import language_prototypes, predicted_languages
from pyspark.sql import functions as F

ENGLISH = """the river runs past old houses where people used to wash their clothes before water came from pipes
every morning children walked along its banks and counted boats which carried bricks timber or coal""".split()
GERMAN = """der alte Bahnhof wurde schon vor vielen Jahren geschlossen aber noch immer warten dort abends einige
Leute weil sie glauben dass irgendwann wieder ein Zug kommt und jemand mit schwerem Koffer aussteigt""".split()
UNLEARNED = [
    "Wczoraj wieczorem poszliśmy na spacer wzdłuż rzeki, a potem zjedliśmy kolację w małej restauracji niedaleko dworca.",
    "Eilen illalla kävelimme joen rannalla ja söimme sitten illallista pienessä ravintolassa lähellä rautatieasemaa.",
    "Dün akşam nehir boyunca yürüyüşe çıktık ve sonra istasyonun yakınındaki küçük bir lokantada akşam yemeği yedik.",
]
SCHEMA = "doc_id long, text string, lang string"


def _labelled():
    random.seed(5)
    return [(i, " ".join(random.choices(words, k=40)), lang) for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 150)]


def _kept(spark, rows):
    return {r.doc_id for r in known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}


def test_every_letter_counts(spark):
    docs = spark.createDataFrame([*_labelled(), (900, "A.", None), (901, "a", None), (902, "?", None)], SCHEMA).coalesce(1)
    got = {r.doc_id: r.lang_pred for r in predicted_languages(docs, language_prototypes(docs, F.lit(True))).collect()}
    assert got[900] == got[901] != "und" and got[902] == "und"


def test_unlabelled_corpus_is_kept(spark):
    rows = [(1, "Some text without a label.", None), (2, "a", None), (3, None, None), (4, "12 !", None)]
    assert _kept(spark, rows) == {1, 2}


def test_only_texts_long_enough_to_judge_are_dropped(spark):
    rows = _labelled()
    short = [(1000 + i, text, None) for i, text in enumerate(["Jazz.", "Quiz?", "Ivy.", "Gym!", "Fjord.", "Ok."])]
    foreign = [(2000 + i, text, None) for i, text in enumerate(UNLEARNED)]
    own = [(3000, "People waited where the boats used to come past, and their children counted old bricks along the banks.", None)]
    assert _kept(spark, [*rows, *short, *foreign, *own]) == {r[0] for r in [*rows, *short, *own]}

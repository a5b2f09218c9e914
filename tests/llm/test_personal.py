"""Personal data in made-up texts against a plain scan; none of the addresses or numbers is real."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from pacebook.llm.personal import masked_text, personal_spans, span_list, without_personal_data
from pacebook.llm.queries import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")),
        "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def _plain(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if _valid(kind, m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_known_forms_match_a_plain_scan(spark):
    random.seed(7)
    parts = ["a.b@x.example.com", "@", "10.0.0.1", "300.1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100", "+12", "é𝄞", " ", "\n", "word", "7", ".", "-"]
    texts = ["".join(random.choices(parts, k=random.choice([0, 3, 10, 900]))) for _ in range(150)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in personal_spans(docs).select("doc_id", span_list(F.col("known")).alias("s")).collect()}
    assert got == {i: _plain(t or "") for i, t in enumerate(texts)}


def test_counts_are_of_each_kind_alone(spark, tmp_path):
    text = "10.0.0.1 a@x.example.com 10.0.0.2 +1 (555) 555-0100, 10.0.0.3"
    spark.createDataFrame([(1, text), (2, "a@x.example.com"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, counts.collect())) == [(1, 1, 3, 0, 1), (2, 1, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_masks_match_a_plain_replacement(spark):
    random.seed(8)
    rows = []
    for i in range(40):
        text = "".join(random.choices("abcé𝄞 ", k=random.choice([10, 3000])))
        starts = sorted(random.choices(range(len(text) - 8), k=random.choice([0, 1, 5, 700])))
        rows.append((i, text, [(s, random.randrange(5), s + random.randrange(1, 8)) for s in starts]))

    def plain(text, spans):
        done, at = "", 0
        for start, kind, end in spans:
            if start >= at:
                done += text[at:start] + f"<{('email', 'ip', 'card', 'phone', 'id')[kind]}>"
            at = max(at, end)
        return done + text[at:]

    frame = spark.createDataFrame(rows, "n int, text string, spans array<struct<start:int,kind:int,end:int>>")
    got = {r.n: r.m for r in frame.select("n", masked_text(F.col("text"), F.col("spans")).alias("m")).collect()}
    assert got == {n: plain(text, spans) for n, text, spans in rows}


def test_identifiers_are_learned_from_their_contexts(spark):
    # Made up: badge numbers stand where addresses stand elsewhere; order numbers don't.
    texts = [f"contact a{i}@x.example.com today" for i in range(30)]
    texts += [f"contact QX{i}77-{i}{i}1Z today" for i in range(4)] + [f"order 55{i}00-{i}11Z shipped" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.learned] for r in personal_spans(docs).collect()}
    assert {i for i, spans in got.items() if spans} == set(range(30, 34))
    assert got[30] == [(8, 4, 8 + len("QX077-001Z"))]


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "at a@b.example", 5, "x", 0), (2, None, 6, "y", 0)], "doc_id long, text string, id int, spans string, `a.b` int")
    got = without_personal_data(docs)
    assert got.columns == docs.columns
    assert sorted(tuple(r) for r in got.collect()) == [(1, "at <email>", 5, "x", 0), (2, None, 6, "y", 0)]


@pytest.mark.parametrize("piece", ["12345678a ", "a1@b.example 10.0.0.1 "])
def test_time_grows_with_the_text(spark, piece):
    docs = spark.createDataFrame([(1, piece * (1_000_000 // len(piece)))], "doc_id long, text string")
    began = time.time()
    assert without_personal_data(docs).agg(F.sum(F.length("text"))).first()[0] > 0
    assert time.time() - began < 60

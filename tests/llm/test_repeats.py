"""Removal of repeated passages against a plain count of all passages."""

import random
from collections import Counter

import pytest

from pacebook.llm.repeats import without_repeats


@pytest.mark.parametrize("most_runs", [1000, 2])
def test_repeated_passages_match_brute_force(spark, most_runs):
    random.seed(2)
    letters = "abcdé \n"
    common = "".join(random.choice(letters) for _ in range(90))
    texts = ["", None, "short", "a" * 70, "xy" * 60]
    for _ in range(60):
        own = "".join(random.choice(letters) for _ in range(random.randint(0, 300)))
        at = random.randint(0, len(own))
        texts.append(own[:at] + common[random.randint(0, 30):random.randint(50, 90)] + own[at:] if random.random() < 0.6 else own)
    texts += [texts[-1], texts[-2]]
    length = 40
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    wanted = {}
    for k, d in enumerate(data):
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        wanted[k] = (len(d), len(gone), spans, bytes(b for i, b in enumerate(d) if i not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, length=length, most_runs=most_runs).collect()}
    assert got == wanted


def test_long_texts_are_read_in_windows(spark):
    random.seed(6)
    letters = "bcdefghijklmnopqrstuvwxyzß"
    passage, text = "A" + "".join(random.choices(letters, k=1500)) + "A", random.choices(letters, k=2_400_000)
    for end, at in enumerate((1000, (1 << 20) - 1200, 1_900_000)):
        text[at - 1:at + len(passage) + 1] = [str(end), *passage, str(end + 5)]
    text = "".join(text)
    row = without_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert bytes(row.kept).decode() == text.replace(passage, "") and row.n_spans == 3

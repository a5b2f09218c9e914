"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

from pacebook.llm.spelling import letter_runs, spelling_variants


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    most = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in most.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def _made_up_words():
    random.seed(5)
    words = []
    for _ in range(60):
        word = "".join(random.choices("abé", k=random.randrange(5, 10)))
        words += [word] * random.choice([5, 30, 160])
        for _ in range(random.randrange(6)):
            at = random.randrange(len(word))
            words += [word[:at] + random.choice(["", "a", "é", word[at] + "b"]) + word[at + 1:]] * random.choice([4, 5, 6, 31])
    return [*words, None, *["x" * 3000] * 5, *["x" * 3001] * 30, *["x" * 3002] * 200, *["short"] * 9]


def test_variants(spark):
    words = _made_up_words()
    frame = spark.createDataFrame([(w, 1, "") for w in words], "word string, n int, near string")
    for most in (4096, 6):
        got = [tuple(r) for r in spelling_variants(frame, most=most).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(words)
    assert any(r[1] and r[2] != r[1] for r in got)


def test_runs_are_maximal_and_whole(spark):
    texts = ["Don't STOP-Stopping ÀÉ×÷ÿa ŒuvreŒuvres", "", None, "a" * 100_000 + "1", "abcdef " * 3]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = Counter((r.doc_id, r.word) for r in letter_runs(docs).collect())
    wanted = Counter((i, "".join(c.lower() if c < "\x80" else c for c in w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert got == wanted


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0

"""Each operator on small made-up rows, against brute force, a round trip or known answers."""

import os
import random
import re

import numpy as np

from pacebook.llm.chat import formatted_conversations, read_masked, read_turns
from pacebook.llm.decontamination import contained_items
from pacebook.llm.embeddings import near_duplicate_vectors
from pacebook.llm.language import language_prototypes, predicted_languages
from pacebook.llm.packing import packed
from pacebook.llm.personal import personal_spans, span_list
from pacebook.llm.quality import fitted_quality, scored_quality
from pacebook.llm.similarity import similar_texts
from pacebook.llm.tokens import token_pieces
from pacebook.llm.urls import Rule, judged_urls
from pyspark.sql import functions as F


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _words(n):
    return [f"w{random.randrange(300)}" for _ in range(n)]


def _components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_similar_texts(spark):
    random.seed(8)
    texts = ["", None, "a", "A", "  "]
    for _ in range(50):
        base = _words(random.choice([3, 7, 12, 40, 150]))
        for _ in range(random.choice([1, 2, 5])):
            copy = list(base)
            if random.random() < 0.6:
                copy[random.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = list(map(_shingles, texts))
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, _components(len(sets), links)))}


def test_contained_items(spark):
    random.seed(9)
    items = [" ".join(_words(n)) for n in (5, 9, 20, 40, 70)] + ["", None]
    texts = [" ".join(_words(50) + [item or ""] + _words(400)) for item in items] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    wanted = {
        (i, j) for i, t in enumerate(texts) for j, item in enumerate(items)
        if _shingles(item) and len(_shingles(item) & _shingles(t)) >= 0.75 * len(_shingles(item))
    }
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, tests).collect()} == wanted


def test_short_items_are_found_inside_documents(spark):
    texts = ["one Two three four five six", "two  three", "three two", "six", None, "", "two three two three"]
    items = ["two three", "TWO THREE", "six", "four five six seven", "two three four five", "one two three four five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in contained_items(docs, tests).collect())
    assert got == [(0, 0), (0, 1), (0, 2), (0, 4), (0, 5), (1, 0), (1, 1), (3, 2), (6, 0), (6, 1)]


def test_near_duplicate_vectors(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    x = np.concatenate([base, base + random.normal(scale=0.15, size=base.shape), base[:5]])
    label = [i % 2 for i in range(40)] * 2 + [i % 2 for i in range(5)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, x[0].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = [(i, j) for i in range(len(x)) for j in range(i) if label[i] == label[j] and unit[i] @ unit[j] >= 0.93]
    count = np.bincount(np.array(links).ravel(), minlength=len(x))
    wanted = {i: (n, c) for i, (n, c) in enumerate(zip(count, _components(len(x), links)))}
    wanted |= {r[0]: (0, r[0]) for r in rows[len(x):]}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect()} == wanted


def test_tokens_and_packing(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["", None, "  two  spaces\n\n x ", "<|endoftext|> it's", "é  b　c", "word " * 300, "12 ab!? \t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packed(token_pieces(docs, path, capacity=64), 64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in own[1:])
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_conversations_read_back(spark):
    # Made-up turns full of control strings.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>"), (1, 1, "assistant", "</s>[INST] \\ [/INST] <\\|é"),
        (2, 0, None, None), (2, 1, "assistant", ""), (None, 0, "a\nb%0A", "x"), (3, 5, "assistant", "<<SYS>>"),
    ]
    rows = formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 4
    for r in rows:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        assert read_turns(r.formatted) == own
        assert read_masked(r.formatted, r.loss_starts, r.loss_ends) == [t for role, t in own if role == "assistant"]


def test_page_verdicts(spark):
    urls = {
        "http://A.com/x?y": ("a.com", "/x", None, "allow"), "https://xxx.org/": ("xxx.org", "/", None, "block"),
        "https://essex.org": ("essex.org", "", None, "allow"), "http://free-casino.org/": ("free-casino.org", "/", None, "block"),
        "http://free.org/free": ("free.org", "/free", None, "allow"), "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
        None: ("", "", None, "allow"), "b.net/es/1": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judged_urls(pages, rules=[Rule("block", "net", "/es/")]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())


def test_personal_spans(spark):
    # Made up: none of these belongs to anyone.
    texts = ["mail a.b@x.example.com, 10.0.0.256 10.0.0.1", "4111 1111 1111 1111 or +1 (555) 555-0100 now", None, "no 12345"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal_spans(docs).select("doc_id", span_list(F.col("known")).alias("s")).orderBy("doc_id").collect()
    assert [r.s for r in got] == ["email:5:22,ip:35:43", "card:0:19,phone:23:40", "", ""]


def test_language_and_quality_are_learned(spark):
    random.seed(1)
    kinds = {"a": ["the", "and", "with", "thing"], "b": ["und", "nicht", "schon", "eine"]}
    rows = [(i, " ".join(random.choices(kinds[k], k=12)), k) for i, k in enumerate("ab" * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 !", "b")], "doc_id long, text string, lang string")
    learned = language_prototypes(docs, F.col("doc_id") < 40)
    got = {r.doc_id: r.lang_pred for r in predicted_languages(docs, learned).collect()}
    assert got == {i: k for i, _, k in rows} | {900: "und", 901: "und"}
    labels = docs.where("doc_id < 40").select("doc_id", (F.col("lang") == "a").cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in scored_quality(docs, fitted_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (k == "a") for i, _, k in rows) and 0 <= scores[900] <= 1


def test_copies_of_copies_link(spark, monkeypatch):
    """Texts that drift apart step by step link through texts between them."""
    from pacebook.llm import similarity

    monkeypatch.setattr(similarity, "GROUP", 3)
    random.seed(12)
    texts = [_words(n) for n in (25, 60, 160, 400, 700)]
    for _ in range(300):
        copy = list(random.choice(texts))
        for _ in range(random.randrange(1, 2 + len(copy) // 30)):
            copy[random.randrange(len(copy))] = f"new{random.randrange(10**6)}"
        texts.append(copy)
    sets = [_shingles(" ".join(t)) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similarity.similar_texts(docs).collect()}
    assert got == dict(enumerate(_components(len(texts), links)))

"""The whole pipeline on made-up documents."""

import os
import random

import corpus_pipeline
import numpy as np


def test_every_stage_takes_effect(spark, tmp_path):
    from tokenizers import Tokenizer

    random.seed(3)
    words = ["".join(random.choices("abcdefgh", k=random.randrange(2, 8))) for _ in range(500)]

    def prose(n):
        return " ".join(random.choices(words, k=n))

    item = prose(40)
    texts = {i: prose(80) for i in range(20)} | {20: None, 21: "12 !", 23: f"{prose(50)} {item} {prose(50)}", 24: "Write to a.b@x.example.com now.", 25: prose(3000)}
    texts[22] = texts[3] + " more"
    folder = str(tmp_path)
    # Nothing says which language a text is in.
    spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, id int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) - {20, 21, 22, 23}

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = {i: 1 + len(tokenizer.encode("Write to <email> now." if i == 24 else texts[i], add_special_tokens=False).ids) for i in {r.doc_id for r in rows}}
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in lengths} == lengths
    filled = np.bincount([r.sequence_id for r in rows], [r.length for r in rows])
    assert filled.max() <= 2048
    # No two sequences would fit into one.
    assert sum(sorted(filled[filled > 0])[:2]) > 2048 or (filled > 0).sum() == 1

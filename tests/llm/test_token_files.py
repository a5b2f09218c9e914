"""Token files: exact round trips of the code, of single files and of whole tables."""

import os
import random

import numpy as np
import pytest

from pacebook.llm.token_files import BLOCK, TokenFile, TokenFileWriter, decoded_blocks, encoded_blocks, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, ids int, start string"


@pytest.mark.parametrize("highest", [0, 1, 50_000, 2**32, 2**60 - 1, 2**60, 2**64 - 1])
def test_any_values_come_back(highest):
    numbers = np.random.default_rng(highest % 1000)
    for n in (0, 1, 59, 61, BLOCK - 1, BLOCK, BLOCK + 1, 5000):
        values = numbers.integers(0, highest, n, dtype=np.uint64, endpoint=True)
        values[numbers.random(n) < 0.3] = 0
        words, per_block = encoded_blocks(values)
        assert (decoded_blocks(words, per_block, n - BLOCK * (len(per_block) - 1)) == values).all()


def test_small_values_take_little_room():
    words, _ = encoded_blocks(np.ones(60 * 17, np.uint64))
    assert len(words) == 17


def test_a_file_is_read_from_any_place(tmp_path):
    path = str(tmp_path / "ids.s8b")
    writer, values = TokenFileWriter(path), np.arange(7000) % 997
    for begin, end in ((0, 0), (0, 3), (3, 2500), (2500, 7000)):
        writer.add(np.array([begin]), np.array([end - begin]), values[begin:end])
    assert writer.close() == (4, 7000)
    file = TokenFile(path)
    assert file.sizes.tolist() == [0, 3, 2497, 4500]
    for begin, end in ((0, 7000), (0, 1), (1023, 1025), (2048, 3072), (6999, 7000), (5, 5)):
        assert file.values(begin, end).tolist() == values[begin:end].tolist()
    with open(path, "r+b") as cut:
        cut.truncate(os.path.getsize(path) - 8)
    with pytest.raises(ValueError):
        TokenFile(path)


def test_tables_come_back_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random.seed(4)
    texts = ["", None, "a", "a <|endoftext|> b", "é  b　c \n\n", "word " * 3000] + [" ".join(random.choices("ab cd é 12 !".split(), k=40)) for _ in range(60)]
    rows = [(7 * i % 66, t, 0, "") for i, t in enumerate(texts)] + [(None, "no id", 0, ""), (3, "again", 0, "")]
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), path, tokenizer, most_values=500)
    plain, start = Tokenizer.from_file(tokenizer), 0
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert len(got) == len(rows) and len(list((tmp_path / "tokens").glob("*.s8b"))) > 3
    for r, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_empty_and_unfinished_tables(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))

"""Token shards against plain lists of ids."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from marketpulse.llm import queries
from marketpulse.llm.wavelet import WaveletMatrix, read_token_documents, write_token_shards


def test_matrix_answers_like_a_list():
    rng = random.Random(2)
    for top in (0, 1, 9, 70_000):
        ids = [rng.randint(0, top) for _ in range(300)]
        matrix = WaveletMatrix.build(np.array(ids, np.uint32))
        assert matrix.decode().tolist() == ids == [matrix.token(i) for i in range(300)]
        for token in {*ids[:20], top + 1}:
            places = [i for i, t in enumerate(ids) if t == token]
            assert matrix.count(token) == len(places) and matrix.count(token, 100) == sum(p < 100 for p in places)
            assert [matrix.find(token, n) for n in range(len(places))] == places


def test_account_of_token_files(spark, warehouse, corpus, tokenizer):
    plain, start = Tokenizer.from_file(tokenizer), 0
    rows = {r.doc_id: tuple(r)[1:] for r in queries.wavelet_tokens(spark, warehouse).collect()}
    for doc_id, text, *_ in sorted(corpus, key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert rows[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_rows_and_an_empty_table(spark, tokenizer, tmp_path):
    plain = Tokenizer.from_file(tokenizer)
    rows = [(4, "two words", "x"), (4, "two words", "x"), (4, None, "x"), (None, "no id", "x"), (9, "", "x"), (1, "word " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    write_token_shards(docs, str(tmp_path / "some"), tokenizer, end_id=2, shard_tokens=3, rows_per_part=2)
    found, start = [], 0
    for r in sorted(read_token_documents(spark, str(tmp_path / "some")).collect(), key=lambda r: r.start):
        assert r.start == start
        start += len(r.ids) // 4
        found.append((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()))
    expected = [(d, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for d, t, _ in rows]
    assert [d for d, _ in found] == [None, 1, 4, 4, 4, 9]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    write_token_shards(docs.limit(0), str(tmp_path / "none"), tokenizer, end_id=2)
    assert read_token_documents(spark, str(tmp_path / "none")).count() == 0

"""Packing puts every token of every document into one place and wastes little room."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketpulse.llm import queries
from marketpulse.llm.packing import OpenSequences, pack_documents
from marketpulse.llm.tokens import TextEncoder


def plain_ids(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def test_remembered_words_give_the_ids_of_whole_texts(tokenizer, corpus):
    encoder = TextEncoder(tokenizer, remembered=300)
    plain = Tokenizer.from_file(tokenizer)
    texts = [t or "" for _, t, *_ in corpus]
    rng = random.Random(1)
    signs = list(" \n\t\r\x0b\x1c\x1f\x85\xa0  'sdtlvermé1٣½!?.,日🙂́") + ["'re", "  ", " \n", "<|endoftext|>"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(3000)]
    assert encoder.by_words
    for start in range(0, len(texts), 500):
        some = texts[start : start + 500]
        expected = [e.ids for e in plain.encode_batch(some, add_special_tokens=False)]
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(some)] == expected


def test_strings_of_added_tokens_get_their_ids(tokenizer):
    ids = TextEncoder(tokenizer).encode(["one <|endoftext|> two", "<|endoftext|><|endoftext|>\n a<|endoftext|", ""])
    assert np.frombuffer(ids[0], "<u4").tolist() == [505, 220, 50256, 734]
    assert np.frombuffer(ids[1], "<u4").tolist() == plain_ids(tokenizer, "<|endoftext|><|endoftext|>\n a<|endoftext|")
    assert ids[2] == b""


def test_words_are_learnt_without_the_signs_after_them(tokenizer):
    encoder, texts = TextEncoder(tokenizer), ["one word, a wörd### word.", "word*** wörd&&& it's word5", ""]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [plain_ids(tokenizer, t) for t in texts]
    assert {chunk for chunk in encoder.known if "rd" in chunk} == {"word", " word", " wörd"}


def test_other_tokenizers_read_whole_texts(tokenizer):
    words = tokenizer.replace("byte_bpe_50k", "word_bpe_49k")
    text = "Some Words, and  more\n words"
    assert np.frombuffer(TextEncoder(words).encode([text])[0], "<u4").tolist() == plain_ids(words, text)


def test_every_token_has_one_place(docs, corpus, tokenizer):
    length = 64
    rows = pack_documents(docs, tokenizer, length=length, end_id=0, group_rows=50).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 4 * length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(corpus)
    for doc_id, text, *_ in corpus:
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*plain_ids(tokenizer, text or ""), 0]
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == length for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= length


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_best_fit_with_a_bound_on_open_sequences(limit):
    rng = random.Random(limit)
    sequences, filled = OpenSequences(100, limit), defaultdict(int)
    for _ in range(3000):
        before = {n: room for room, own in enumerate(sequences.by_room) for n in own}
        assert len(before) == sequences.open <= limit
        size = rng.randint(1, 100)
        fits = [room for room in before.values() if room >= size]
        number, offset = sequences.place(size)
        assert offset == filled[number]
        assert before[number] == min(fits) if fits else number not in before and not offset
        filled[number] += size
        after = {n: room for room, own in enumerate(sequences.by_room) for n in own}
        closed = before.keys() - after.keys() - {number}
        assert not closed or len(before) == limit
        for n in closed:  # the fullest
            assert before[n] == min(room for other, room in before.items() if other != number)


def test_few_sequences(spark, tokenizer):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(1, 120)) for i in range(3000)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, length=128)
    tokens, sequences = packed.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert sequences <= 1.02 * tokens / 128 + 1


def test_account_of_packed_sequences(spark, warehouse, corpus, tokenizer):
    rows = queries.packed_sequences(spark, warehouse).where("length < 2048 and piece = 0 and start = 0").collect()
    texts = {d: t for d, t, *_ in corpus}
    single = [r for r in rows if len(plain_ids(tokenizer, texts[r.doc_id] or "")) + 1 == r.length]
    assert len(single) > 50
    for r in single:
        ids = np.array([*plain_ids(tokenizer, texts[r.doc_id] or ""), 0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids.tobytes())


def test_empty_table(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_repeated_rows_are_packed_each(spark, tokenizer):
    docs = spark.createDataFrame([(1, "two words", "x")] * 3 + [(None, None, "x")], "doc_id long, text string, length string")
    rows = pack_documents(docs, tokenizer, length=4).collect()
    assert sorted(r.length for r in rows) == [1, 3, 3, 3]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4

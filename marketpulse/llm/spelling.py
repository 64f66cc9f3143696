"""Grouping of spelling variants: words one edit apart, each pointing to a much more frequent one.

**Blocks.**  A word is cut into a few parts.  One edit touches only one of
them, so two near words agree in all the others; words meet by all parts but
one, and only what differs is left to compare.

**Comparing.**  The differing parts of a block are sorted and scanned once for
every word.  The rows of the edit matrix, three cells around the diagonal,
are kept for the letters that the next word shares with the one before, and
words are skipped while they share letters that already need two edits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved, text_slices, utf8_texts

WORDS_AT_ONCE = 300_000


def word_counts(docs: DataFrame, *, letters: str = "a-zÀ-ÿ", min_length: int = 5, text_column: str = "text") -> DataFrame:
    """Every word of at least ``min_length`` letters with its occurrences ``n``; ASCII capitals count as small letters."""
    find = re.compile(f"[{letters}]{{{min_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], names=["word", "n"])

        for batch in text_slices(batches, text_column):
            for text in utf8_texts(batch, text_column):
                counts.update(find(text.lower().decode()))
            if len(counts) > WORDS_AT_ONCE:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def next_row(row: tuple[int, int, int], query: str, depth: int, letter: str) -> tuple[int, int, int]:
    """The edit matrix's row after one more letter: edits to the query's first ``depth - 1``, ``depth`` and ``depth + 1`` letters.

    The query has one padding letter before it and two after it.
    """
    less, equal, more = row
    less = min(less + (query[depth - 1] != letter), equal + 1)
    equal = min(equal + (query[depth] != letter), more + 1, less + 1)
    return less, equal, min(more + (query[depth + 1] != letter), equal + 1)


def one_edit_apart(query: str, words: list[str], shared: list[int]) -> Iterator[int]:
    """Places of the words that differ from the query by exactly one edit.

    ``words`` are sorted, and ``shared`` says how many letters each begins
    with like the one before it.
    """
    padded, size = f"\0{query}\0\0", len(query)
    rows, dead = [(2, 0, 1)], None
    for place, word in enumerate(words):
        if dead is not None and shared[place] >= dead:
            continue
        dead = None
        del rows[shared[place] + 1 :]
        for depth in range(len(rows), min(len(word), size + 1) + 1):
            row = next_row(rows[-1], padded, depth, word[depth - 1])
            if min(row) > 1:
                dead = depth
                break
            rows.append(row)
        if dead is None and -1 <= size - len(word) <= 1 and rows[len(word)][size - len(word) + 1] == 1:
            yield place


def near_words(words: DataFrame, parts: int = 4) -> DataFrame:
    """Pairs of words one edit apart, both ways round: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct words of at least ``parts + 1`` letters and their ``n``.  Pairs may repeat.
    """
    length = F.length("word")

    def place(size: int, part: int):
        """Letters before the part, and the letters from the part's end on, for words of ``size`` letters or one more."""
        size = length - 1 if size else length
        start, after = F.floor(size * part / parts).cast("int"), size - F.floor(size * (part + 1) / parts).cast("int")
        return F.struct(
            size.alias("size"), F.lit(part).alias("part"), F.concat(F.substr("word", F.lit(1), start), F.substr("word", length - after + 1)).alias("rest"),
            F.substr("word", start + 1, length - after - start).alias("own"),
        )

    places = F.array(*(place(longer, part) for longer in (0, 1) for part in range(parts)))
    blocks = words.select(F.explode(places).alias("place"), "n").select("place.size", "place.part", "place.rest", "place.own", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        found: list[tuple[str, int, str, int]] = []

        def pairs() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.int64()) * 2)], names=["word", "n", "near", "near_n"])

        for (size, part, rest), block in groupby(rows, itemgetter(0, 1, 2)):
            *_, own, counts = zip(*block)
            short = size - len(rest)
            if len(own) == 1 or short not in map(len, own):
                continue
            start = size * part // parts
            full = [(rest[:start] + o + rest[start:], n) for o, n in zip(own, counts)]
            shared = [0, *(len(commonprefix(pair)) for pair in zip(own, own[1:]))]
            for at, query in enumerate(own):
                if len(query) == short:
                    for other in one_edit_apart(query, own, shared):
                        found.append((*full[at], *full[other]))
                        if len(own[other]) > short:
                            found.append((*full[other], *full[at]))
            if len(found) > 10_000:
                yield pairs()
                found.clear()
        yield pairs()

    key = ["size", "part", "rest"]
    return blocks.repartition(*key).sortWithinPartitions(*key, "own").mapInArrow(compare, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form``s that begins at the word; chains have no circles."""
    found = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = saved(found.select("word", "root").join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if found.where("next is not null").isEmpty():
            return found.select("word", "root")


def spelling_variants(
    docs: DataFrame, *, min_length: int = 5, min_count: int = 3, ratio: float = 2, text_column: str = "text",
) -> DataFrame:
    """Group the words of a corpus by what they are probably meant to be.

    Words are runs of Latin letters (ASCII and U+00C0 to U+00FF) of at least
    ``min_length`` letters with ``min_count`` occurrences or more.  Two words
    are near if one inserted, deleted or replaced letter makes them equal.
    Returns one row per word: ``word``, ``n`` (occurrences), ``n_near``,
    ``form`` (the most frequent near word, by code point on ties, if it
    occurs ``ratio`` times as often; else null), ``form_n``, and ``root``,
    where following forms ends (the word itself without a form).

    Null and empty texts add no words, repeated rows count each time, and an
    empty table gives an empty result.
    """
    words = saved(word_counts(docs, min_length=min_length, text_column=text_column).where(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).repartition("word").dropDuplicates(["word", "near"]).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(near.select(
        "word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ), "spelling-forms")
    roots = last_forms(forms.where("form is not null"))
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"),
    )

"""Paragraph groups against a comparison of all pairs."""

import random

from marketpulse.llm import queries
from marketpulse.llm.paragraph_minhash import bands_for, repeated_paragraphs


def plain_paragraphs(text, min_words):
    words = [(n, w) for n, line in enumerate((text or "").encode().lower().split(b"\n")) for w in line.split()]
    seen = set()
    for n in sorted({n for n, _ in words}):
        own = [i for i, (line, _) in enumerate(words) if line == n]
        first, end = own[0], own[0] + (len(own) if len(own) >= min_words else 2 * min_words)
        if end > len(words):
            first, end = max(0, len(words) - 2 * min_words), len(words)
        if (first, end) not in seen:
            seen.add((first, end))
            some = [w for _, w in words[first:end]]
            until = words[end - 1][0] + (end == len(words) or words[end][0] != words[end - 1][0])
            yield n, until, {tuple(some[i : i + 5]) for i in range(max(1, len(some) - 4))}


def plain_lines(texts, min_words=15):
    """Every line to remove, with the first paragraph that links of at least 0.8 reach."""
    rows = [((d, n), until, s) for d, t in sorted(texts, key=lambda r: r[0]) for n, until, s in plain_paragraphs(t, min_words)]
    group = {p: p for p, *_ in rows}
    changed = True
    while changed:
        changed = False
        for i, (p, _, a) in enumerate(rows):
            for q, _, b in rows[i + 1 :]:
                if group[p] != group[q] and len(a & b) >= 0.8 * len(a | b):
                    group[p] = group[q] = min(group[p], group[q])
                    changed = True
    found, ends = {}, {}
    for (doc_id, n), until, _ in rows:
        first = group[doc_id, n]
        begins, end = ends.get((first, doc_id), (n, 0))
        begins = begins if n < end else n  # an overlapping paragraph is part of the same occurrence
        ends[first, doc_id] = begins, max(end, until)
        if (doc_id, begins) != first:
            for line in range(n, until):
                found[doc_id, line] = min(first, found.get((doc_id, line), first))
    return found


def rows_of(found):
    rows = found.collect()
    lines = {(r.doc_id, r.line): (r.first_id, r.first_line) for r in rows}
    assert len(lines) == len(rows)
    return lines


def test_edited_copies_are_found(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    originals = [rng.choices(words, k=rng.randint(30, 90)) for _ in range(30)]
    texts = []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(1, 3)):
            line = list(rng.choice(originals)) if rng.random() < 0.7 else rng.choices(words, k=40)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 6])):
                line[rng.randrange(len(line))] = rng.choice(words).upper()
            lines.append(" ".join(line))
        texts.append((i, "\n".join([*lines, "a short line"])))
    found = repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), recall=0.999999)
    expected = plain_lines(texts)
    assert rows_of(found) == expected
    assert len(expected) > 40


def test_blocks_connect_what_whole_bands_connect(spark):
    rng = random.Random(4)
    notice, texts = [f"n{i}" for i in range(60)], []
    for i in range(90):  # from few to many changed words: some copies are linked only through others
        line = list(notice)
        for at in rng.sample(range(0, 60, 6), rng.choice([0, 1, 1, 2, 3])):
            line[at] = f"x{rng.randrange(4)}"
        texts.append((i, " ".join(line)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = repeated_paragraphs(docs, recall=0.9999, block_members=4)
    expected = plain_lines(texts)
    assert rows_of(found) == expected
    assert 40 < len(expected) < 89


def test_short_lines_take_part_with_the_next(spark):
    words = [f"w{i}" for i in range(60)]
    notice = "\n".join(" ".join(words[i : i + 4]) for i in range(0, 36, 4))
    rows = [(1, f"own opening\n{notice}\n\n{' '.join(words[36:])}"), (2, f"{notice}\nlast line"), (3, "just so"), (4, "Just  so\n"), (5, "a\n" * 60)]
    found = rows_of(repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == plain_lines(rows)
    assert {line for doc_id, line in found if doc_id == 2} >= {0, 1, 2, 3, 4, 5, 6, 7} and (4, 0) in found and (5, 0) not in found


def test_copies_within_long_lines_are_found(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(20000)]
    copied = rng.sample(words, 90)
    rows, places = [], {}
    for i in range(40):  # made-up texts of one line; every other one holds the same passage somewhere
        before, after = rng.choices(words, k=rng.randint(60, 200)), rng.choices(words, k=150)
        places[i] = len(before)
        rows.append((i, " ".join([*before, *(copied if i % 2 else []), *after])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert repeated_paragraphs(docs).count() == 0
    found = {r.doc_id: r.passages for r in repeated_paragraphs(docs, passage_words=20).collect()}
    assert found.keys() == set(range(3, 40, 2))
    for doc_id, passages in found.items():
        for p in passages:
            assert p.first_id in range(1, doc_id, 2) and p.until == p.start + 20
            assert p.start - places[doc_id] == p.first_start - places[p.first_id]


def test_every_copy_of_fifty_words_is_found(spark):
    rng = random.Random(12)
    words, rows = [f"w{i}" for i in range(50000)], []
    for i in range(40):  # made-up texts; each of these has 50 words in common with one other
        copied = rng.sample(words, 50)
        rows += [(at, " ".join([*rng.choices(words, k=rng.randint(60, 200)), *copied, *rng.choices(words, k=100)])) for at in (i, 100 + i)]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), passage_words=20).collect()
    assert {r.doc_id: {p.first_id for p in r.passages} for r in found} == {100 + i: {i} for i in range(40)}


def test_bands_reach_the_recall():
    bands = bands_for(0.8, 0.995, 5)
    assert 1 - (1 - 0.8**5) ** bands >= 0.995 > 1 - (1 - 0.8**5) ** (bands - 1)


def test_copies_and_odd_rows(spark, warehouse, docs, corpus):
    rows = rows_of(queries.repeated_long_paragraphs(spark, warehouse))
    expected = plain_lines([(d, t) for d, t, *_ in corpus if len(t or "") < 8000])
    assert expected.keys() <= rows.keys()
    odd = spark.createDataFrame([(1, None), (1, None), (None, "a " * 50), (2, "a " * 50), (2, "a " * 50)], "doc_id long, text string")
    assert repeated_paragraphs(odd).count() == 0
    assert repeated_paragraphs(odd.limit(0)).count() == 0

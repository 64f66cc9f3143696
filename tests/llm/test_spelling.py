"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from marketpulse.llm.spelling import one_edit_apart, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(texts, min_length=5, min_count=3):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = form if form and counts[form] >= 2 * n else None
        rows[word] = (n, len(near))
    for word in rows:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] += (forms[word], counts.get(forms[word]), root)
    return rows


def test_scan_of_sorted_words():
    rng = random.Random(7)
    for _ in range(300):
        words = sorted({"".join(rng.choices("abç", k=rng.randint(0, 6))) for _ in range(rng.randint(1, 60))})
        shared = [0, *(next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(words, words[1:]))]
        query = "".join(rng.choices("abç", k=rng.randint(0, 6)))
        assert [words[i] for i in one_edit_apart(query, words, shared)] == [w for w in words if one_edit(query, w)]


def test_variants_and_chains(spark):
    rng = random.Random(9)
    stems = ["".join(rng.choices("abeéÀñ", k=rng.randint(4, 11))) for _ in range(60)]
    texts = [None, "", "x" * 40_000, "word1word straße naïve", *["aaaaa aaaaaa Aaaaaaa"] * 3]
    for _ in range(900):  # made-up words with slips of one letter
        words = []
        for _ in range(12):
            word = stems[int(len(stems) * rng.random() ** 3)]
            for _ in range(rng.choice([0, 0, 0, 1, 2, 3])):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", word[at] * 2, "e", "É"]) + word[at + 1 :]
            words.append(rng.choice([word, word.upper()]))
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(5)
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    expected = plain_variants(texts)
    assert found == expected
    assert any(r[2] and r[2] != r[4] for r in expected.values()) and len(expected) > 200
    assert spelling_variants(docs.limit(0)).count() == 0

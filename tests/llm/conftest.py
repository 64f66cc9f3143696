import os
import random

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed=5):
    """Invented prose with the odd cases that corpora have: every text here is made up for the tests."""
    rng = random.Random(seed)
    syllables = ["an", "the", "ou", "er", "ti", "re", "ha", "sh", "né", "über", "日本", "lo", "mi", "ka"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)]

    def prose(words):
        out = []
        for _ in range(words):
            w = rng.choice(vocabulary)
            out.append(rng.choice([w, w, w, w.capitalize(), w + ",", w + ".", w + ".\n"]))
        return " ".join(out)

    texts = [prose(rng.randint(1, 400)) for _ in range(60)]
    texts += [None, "", " ", "\n\n", "\t \x0b", "one", "Two words", "a b c", "A  B\n\n c   d \t e", "!!!", "naïve CAFÉ, 3.14% of x"]
    texts += ["Heat " * 300, "spam*** " * 90, "same line\n" * 40, "x" * 30_000, prose(9_000), "\x1c\x1d mixed lines here "]
    texts += [texts[3]] * 25  # exact copies
    for i in range(12):  # near copies
        words = texts[7].split(" ")
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


def document_rows(texts):
    return [(i * 3, t, "en", "src0", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus():
    return document_rows(made_up_texts())


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCUMENT_SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def warehouse(spark, docs, corpus, tmp_path_factory):
    """A folder of tables: the corpus, a benchmark that shares passages with it, and labels."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    docs.write.parquet(f"{root}/documents.parquet")
    texts = [t for _, t, *_ in corpus]
    items = [
        (1, " ".join(texts[0].split(" ")[:15])), (2, texts[1].upper()), (10, "Two, words!"), (11, "one"), (12, None), (13, ""),
        (14, " ".join(texts[5].split(" ")[3:25]) + " closing words found nowhere"), (14, "naïve cafÉ 3"), (15, "not in any text at all"),
    ]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

"""Corpus jobs over the warehouse tables ``documents``, ``benchmark`` and ``labels``.

Every job takes the session and the folder of the tables, runs one of the
corpus operators over the whole table with production settings, and
returns a compact account of the result: ids, counts and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.decontamination import with_benchmark_passages
from marketpulse.llm.line_quality import LineModel, train_on_sample, with_quality
from marketpulse.llm.line_templates import without_recurring_lines
from marketpulse.llm.mixing import mixed_sources
from marketpulse.llm.packing import pack_documents
from marketpulse.llm.paragraph_minhash import repeated_paragraphs
from marketpulse.llm.repeated_passages import without_repeated_passages
from marketpulse.llm.sharding import shuffled_shards, write_shards
from marketpulse.llm.simhash import near_duplicate_components
from marketpulse.llm.wavelet import read_token_documents, write_token_shards
from marketpulse.llm.weak_supervision import judge_documents
from marketpulse.session import new_run_path
from marketpulse.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(spark: SparkSession, root: str) -> DataFrame:
    """Id and text of all documents."""
    return read_table(spark, root, "documents").select("doc_id", "text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    packed = pack_documents(texts(spark, root), tokenizer_path(), length=2048, end_id=0)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages of ten words shared with the benchmark."""
    matched = with_benchmark_passages(texts(spark, root), read_table(spark, root, "benchmark"), window_words=10)
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["first"])
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return matched.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )


def random_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into eight shard folders and list where each document went.

    Shards hold equal numbers of documents, give or take one (law ``rows``).
    """
    docs, path = texts(spark, root), new_run_path(spark, "shards")
    write_shards(shuffled_shards(docs, 8), path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprints of 4-word shingles, 4 bits apart at most."""
    linked = near_duplicate_components(texts(spark, root), shingle_words=4, max_bits=4)
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def supervised_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the combined quality rules on every document, with the counts behind it."""
    judged = judge_documents(texts(spark, root))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability",
    )


def wavelet_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all token ids to wavelet shards, read the shards back, and list where each document lies."""
    path = new_run_path(spark, "tokens")
    write_token_shards(texts(spark, root), path, tokenizer_path(), end_id=2)
    read = read_token_documents(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: a fifth of them, by checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def line_quality_model(spark: SparkSession, root: str) -> LineModel:
    """The line model, trained on labels that are not held out."""
    return train_on_sample(texts(spark, root), read_table(spark, root, "labels").where(~held_out()))


def line_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of training."""
    scored = with_quality(texts(spark, root), line_quality_model(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs: long ones in two documents, short ones in five."""
    return without_recurring_lines(texts(spark, root))


def passages_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are cut out."""
    cut = without_repeated_passages(texts(spark, root), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["until"] - r["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_long_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Lines of paragraphs of 15 words or more that nearly repeat an earlier paragraph of the corpus, and repeated passages within lines."""
    return repeated_paragraphs(texts(spark, root), passage_words=20)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half corpora takes, repeats counted.

    Sources weigh 5, 2, 1 and so on in turn, and none is taken more than twice.
    """
    mixed = mixed_sources(read_table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most_copies=2)
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["until"] - p["start"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))

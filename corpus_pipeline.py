"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes the session, the documents that the stage before it
kept, and the folder of the warehouse tables.  :func:`run` writes the result
of each stage to the shared work folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.batches import free_name, saved
from marketpulse.llm.decontamination import with_benchmark_passages
from marketpulse.llm.line_quality import with_quality
from marketpulse.llm.line_templates import without_recurring_lines
from marketpulse.llm.packing import pack_documents
from marketpulse.llm.queries import line_quality_model, tokenizer_path
from marketpulse.llm.simhash import near_duplicate_components
from marketpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model finds unlikely to be good."""
    return with_quality(docs, line_quality_model(spark, sf_dir)).where("score >= 0.3").select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines of recurring templates, and documents that had little else: fragments would hide that they are copies."""
    name = free_name("length_before", docs)
    left = without_recurring_lines(docs.withColumn(name, F.length("text")))
    left = left.where((F.col("n_dropped_lines") == 0) | (2 * F.length("text") >= F.col(name)) & F.col("text").rlike("\\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and all documents without an id."""
    groups = near_duplicate_components(docs, shingle_words=4, max_bits=4)
    firsts = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return firsts.union(docs.where("doc_id is null"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage of ten words with the benchmark."""
    return with_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).where("size(passages) = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path(), length=2048, end_id=0)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

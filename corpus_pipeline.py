"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.

Null and empty texts have no words, so they are near duplicates of each other: one is kept and
packed as a single end token. Duplicate rows are also removed, and the lowest id is kept among
identical documents. Rows with null or duplicate ids are evaluated by their own text, long texts are
not truncated, extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.llm.decontamination import decontaminate
from schoolpulse.llm.frames import stored
from schoolpulse.llm.packing import pack_documents
from schoolpulse.llm.passages import remove_repeated_passages
from schoolpulse.llm.queries import read_table, toxicity_chain
from schoolpulse.llm.simhash import drop_near_duplicates
from schoolpulse.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled corpus."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, toxicity_chain(corpus, labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    return remove_repeated_passages(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token ids, into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

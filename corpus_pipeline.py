"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the previous stage's output and the directory containing the tables used for model
training and lookups. The four filters return rows unchanged and preserve all columns. Null text is
treated as an empty string, and empty input produces empty output. The classifiers keep or drop
duplicate rows together, and deduplication reduces them to a single row. See the operators'
docstrings for other edge cases.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import corpus
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.quality_classifier import filter_by_quality
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.toxicity import drop_toxic
from skyledger.session import build_session
from skyledger.warehouse import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the span tagger flags as toxic."""
    return drop_toxic(
        docs, corpus.train_toxicity_model(spark, sf_dir), corpus.TOXICITY_THRESHOLD
    )


def remove_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return filter_by_quality(
        docs, corpus.train_quality_model(spark, sf_dir), corpus.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, corpus.NEAR_DEDUP_SETTINGS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, corpus.read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their token IDs as segments of packed training sequences."""
    return corpus.build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_poor_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to a location in the
    shared checkpoint directory.
    """
    output_dir = output_dir or scratch_folder(spark)
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)

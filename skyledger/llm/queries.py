"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, crc32, lower, lpad, size

from skyledger.llm import corpus
from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.decontamination import find_leaks
from skyledger.llm.encoding import resolve_tokenizer_path
from skyledger.llm.html_extraction import extract_main_text, fit_extraction_model
from skyledger.llm.quality_classifier import score_quality
from skyledger.llm.quality_rules import apply_quality_rules, fit_rule_model
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.token_counts import build_counter, count_tokens
from skyledger.llm.token_shards import write_token_shards
from skyledger.llm.toxicity import score_toxicity
from skyledger.warehouse import scratch_folder


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, corpus.train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        corpus.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_rule_model(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(docs, model)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(corpus.WORD_TOKENIZER)
    shards = write_token_shards(
        docs, scratch_folder(spark), tokenizer_path, corpus.END_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality classifier score, prediction and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, corpus.train_quality_model(spark, data_dir)).select(
        "doc_id",
        corpus.is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= corpus.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ``doc_id`` of its group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, corpus.NEAR_DEDUP_SETTINGS)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counted = count_tokens(
        docs, build_counter(docs, resolve_tokenizer_path(corpus.BYTE_TOKENIZER))
    )
    over_limit = (col("n_tokens") > corpus.TOKEN_LIMIT).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    return corpus.build_training_pieces(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("token_ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark passages it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    annotated = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_count = size(array_distinct("leaks.item_id")).cast("bigint").alias("n_items")
    return annotated.select("doc_id", "contaminated", item_count, "leaks")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extraction_model(pages))
    length = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", length)

"""Table access, settings and models shared by the corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skyledger.llm.encoding import resolve_tokenizer_path
from skyledger.llm.packing import PackingRules, pack_documents, explode_sequence_pieces
from skyledger.llm.quality_classifier import QualityClassifier, fit_classifier
from skyledger.llm.simhash import SimHashSettings
from skyledger.llm.toxicity import ToxicityModel, fit_on_documents
from skyledger.sources.dataset import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
NEAR_DEDUP_SETTINGS = SimHashSettings(shingle_words=4, max_distance=4)
PACKING_RULES = PackingRules(max_tokens=2048, pad_powers_of_two=False)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 20% of documents held out for toxicity evaluation."""
    return _in_fold(folds=5, fold=0)


def is_quality_holdout() -> Column:
    """Return a predicate for the 25% of documents held out for quality evaluation."""
    return _in_fold(folds=4, fold=2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxic span tagger on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return fit_on_documents(read_corpus_table(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_classifier(read_corpus_table(spark, data_dir, "documents"), labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece with its position, ``token_ids`` and their checksum."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID, PACKING_RULES
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _in_fold(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)

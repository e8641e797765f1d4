"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are read once, and only their fingerprints are shuffled. Fingerprints are deduplicated before
the similarity search, so any number of exact duplicates costs it no more than a single document.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from xxhash import xxh64_intdigest

from skyledger.llm.covering import TileSize, find_spanning_edges
from skyledger.llm.tasks import apply_text_udf, unique_column_name
from skyledger.operators.components import with_components
from skyledger.operators.joins import join_lookup
from skyledger.warehouse import checkpoint

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 4
    max_distance: int = 4
    tile: TileSize = TileSize()


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are joined by spaces and
    weighted by frequency. Text with fewer than ``shingle_words`` words is a single shingle, and
    blank text hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        total += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > total).tobytes(), "little")


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``fingerprint`` (signed 64-bit) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Null and blank texts have fingerprint zero and
    are matched like any other. Duplicate rows are preserved. ``component_id`` is null only if all
    ids in the component are null. Other columns are ignored, and empty input gives empty output.
    """
    hashed = checkpoint(docs.select("doc_id", _fingerprint_column(docs, settings)))
    representatives = _find_component_representatives(hashed, col("doc_id"), settings)
    grouped = join_lookup(hashed, representatives, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group of ``near_duplicate_groups``.

    The row with the minimum ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text,
    and arbitrarily among rows with the same id and text.
    """
    key_col = unique_column_name(docs, "_key")
    dedup_key = struct(
        col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        xxhash64("text", col("text").isNull()).alias("text_hash"),
    )
    hashed = checkpoint(
        docs.select(dedup_key.alias(key_col), _fingerprint_column(docs, settings))
    )
    keys_to_keep = (
        _find_component_representatives(hashed, col(key_col), settings)
        .select(col("leader").alias(key_col))
        .distinct()
    )
    deduplicated = docs.withColumn(key_col, dedup_key).dropDuplicates([key_col])
    return deduplicated.join(keys_to_keep.hint("merge"), key_col, "left_semi").drop(
        key_col
    )


def _fingerprint_column(docs: DataFrame, settings: SimHashSettings) -> Column:
    func = partial(_compute_fingerprints, shingle_words=settings.shingle_words)
    return apply_text_udf(docs.sparkSession, func, "bigint").alias("fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    unsigned = [
        simhash(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(np.array(unsigned, np.uint64).view(np.int64))


def _find_component_representatives(
    hashed: DataFrame, sort_key: Column, settings: SimHashSettings
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's minimum ``sort_key``, as ``leader``."""
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    edges = find_spanning_edges(
        distinct.select("fingerprint"), settings.max_distance, settings.tile
    )
    nodes = distinct.withColumnRenamed("fingerprint", "node")
    members = checkpoint(with_components(nodes, edges, scope=[]))
    representatives = checkpoint(
        members.groupBy("component").agg(F.min("least").alias("leader"))
    )
    joined = join_lookup(members, representatives, ["component"])
    return checkpoint(joined.select(col("node").alias("fingerprint"), "leader"))

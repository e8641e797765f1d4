"""Exact token counts using a two-tier map-side lookup.

The first tier is a small broadcast hash table of token counts for frequent pre-tokens. Misses are
encoded through each worker's local cache. Nothing is shuffled, and the table is only an
optimisation: any table built with the same tokenizer gives the same counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from skyledger.llm.encoding import Encoder
from skyledger.llm.pretokens import MAX_KEY_BYTES, PretokenTable, build_table_keys
from skyledger.llm.ragged import Ragged
from skyledger.llm.tasks import (
    apply_text_udf,
    broadcast_value,
    iter_text_slices,
    sanitise_text,
)
from skyledger.warehouse import checkpoint

_SUMMARY_SCHEMA = "pretoken binary, count bigint"
_SUMMARIES_PER_MERGE = 64


@dataclass(frozen=True)
class TokenCounter:
    """An encoder with precomputed token counts for frequent pre-tokens, about 33 bytes per entry."""

    encoder: Encoder
    frequent: PretokenTable
    lengths: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        pretokens, bounds = self.encoder.cutter.cut(texts)
        distinct = pc.dictionary_encode(pretokens)
        entry_ids = self.frequent.find(build_table_keys(distinct.dictionary))
        is_miss = entry_ids < 0
        counts = np.empty(len(entry_ids), np.int64)
        counts[~is_miss] = self.lengths[entry_ids[~is_miss]]
        counts[is_miss] = self.encoder.encode_pretokens(
            distinct.dictionary.filter(is_miss)
        ).lengths
        return pa.array(Ragged(counts.take(distinct.indices.to_numpy()), bounds).sums())


def build_counter(
    docs: DataFrame, tokenizer_path: str, table_size: int = 2**16
) -> TokenCounter:
    """Build a counter with a lookup table of up to ``table_size`` frequent pre-tokens in ``docs``.

    The counter can be reused for other corpora to avoid repeating this full scan.
    """
    encoder = Encoder(tokenizer_path)
    pretokens = _find_frequent_pretokens(docs, encoder, table_size)
    table = PretokenTable(len(pretokens))
    table.add(build_table_keys(pretokens))
    lengths = encoder.encode_pretokens(pretokens).lengths
    return TokenCounter(
        encoder, table, lengths.astype(np.min_scalar_type(lengths.max(initial=0)))
    )


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``.

    No special tokens are added; any that appear in a text are counted as the tokenizer counts them.
    Both counts are 0 for null or empty text. Rows are counted independently, including duplicates.
    Existing columns with these names are overwritten; other columns pass through.
    """
    with_bytes = docs.withColumn(
        "n_bytes", octet_length(sanitise_text()).cast("bigint")
    )
    return with_bytes.withColumn(
        "n_tokens", apply_text_udf(docs.sparkSession, counter, "bigint")
    )


def _find_frequent_pretokens(docs: DataFrame, encoder: Encoder, size: int) -> pa.Array:
    """Find frequent pre-tokens by tree aggregation of bounded-size, per-partition summaries."""
    broadcast_encoder = broadcast_value(docs.sparkSession, encoder)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch.column(0)):
                pretokens, counts = pc.value_counts(
                    broadcast_encoder.value.cutter.cut(texts)[0]
                ).flatten()
                fits_key = pc.less_equal(pc.binary_length(pretokens), MAX_KEY_BYTES)
                yield pa.record_batch({"pretoken": pretokens, "count": counts}).filter(
                    fits_key
                )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge(count_pretokens(batches))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter(_heavy_hitters(batches, size))

    summaries = checkpoint(
        docs.select(sanitise_text()).mapInArrow(summarize, _SUMMARY_SCHEMA)
    )
    while (num_partitions := summaries.rdd.getNumPartitions()) > 1:
        coalesced = summaries.coalesce(math.ceil(num_partitions / _SUMMARIES_PER_MERGE))
        summaries = checkpoint(coalesced.mapInArrow(merge, _SUMMARY_SCHEMA))
    return summaries.toArrow()["pretoken"].combine_chunks()


def _heavy_hitters(counts: Iterable[pa.RecordBatch], size: int) -> list[pa.RecordBatch]:
    """Build a mergeable Misra-Gries summary, retaining all items over 1 / (size + 1) of the total."""
    buffered: list[pa.RecordBatch] = []
    for batch in counts:
        buffered.append(batch)
        if sum(map(len, buffered)) > 16 * size:
            buffered = _reduce_summary(buffered, size)
    return _reduce_summary(buffered, size) if buffered else []


def _reduce_summary(counts: list[pa.RecordBatch], size: int) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(counts).group_by("pretoken", use_threads=False)
    totals = groups.aggregate([("count", "sum")])
    sums = totals["count_sum"].to_numpy()
    if len(sums) > size:
        sums = sums - np.partition(sums, -size - 1)[-size - 1]
    return (
        pa.table({"pretoken": totals["pretoken"], "count": sums})
        .filter(sums > 0)
        .to_batches()
    )

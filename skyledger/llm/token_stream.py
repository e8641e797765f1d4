"""Tokenize a corpus into a single stream, in ascending ``doc_id`` order, and process it in blocks.

The stream is range-partitioned into runs of consecutive documents. Texts are encoded map-side, so
only their token ids are shuffled, and only once. Run and block boundaries depend on the data alone,
not on the input partitioning, so a retried task produces the same blocks.

A hot ``doc_id`` spans several runs. Its duplicate rows are counted first and encoded once, and the
copies are then distributed evenly across those runs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    crc32,
    explode,
    least,
    lit,
    sequence,
)

from skyledger.llm.encoding import Encoder
from skyledger.llm.ragged import Ragged, iter_row_slices
from skyledger.llm.tasks import SLICE_BYTES, broadcast_value, sanitise_text

_SAMPLED_IDS_PER_RUN = 16
_NULL_ID_RANK = -(2**63)
_ENCODED_SCHEMA = (
    "doc_id bigint, ids binary, copies bigint, first_run bigint, last_run bigint"
)


@dataclass(frozen=True)
class StreamLayout:
    """Settings for partitioning the stream into runs and blocks.

    Each run is processed by one task and has about ``run_documents`` documents, or more if needed
    to stay within ``max_runs``. A block is the unit a task holds in memory: whole documents
    totalling at most ``block_tokens`` tokens, or a single document that exceeds that limit.
    """

    run_documents: int = 4_096
    max_runs: int = 100_000
    block_tokens: int = 2**23


@dataclass(frozen=True)
class TokenBlock:
    """Consecutive documents in a run, starting at token offset ``run_offset``."""

    run: int
    run_offset: int
    doc_ids: pa.Array
    tokens: Ragged


def map_token_blocks(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    layout: StreamLayout,
    func: Callable[[TokenBlock], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and apply ``func`` to each token block.

    Null ids sort first. Documents with the same id are adjacent and ordered deterministically by
    their tokens.
    """
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    run_starts = _run_starts(texts_df.select("doc_id"), layout)
    broadcast_args = broadcast_value(docs.sparkSession, (encoder, run_starts))
    id_type = encoder.id_type

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(
                Ragged.from_arrow(batch["text"]).bounds, SLICE_BYTES
            ):
                yield _encode_batch(batch[row_slice], *broadcast_args.value, end_id)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_token_blocks(batches, id_type, layout.block_tokens):
            yield from func(block)

    return (
        _distribute_to_runs(
            _with_duplicate_counts(texts_df, run_starts).mapInArrow(
                encode, _ENCODED_SCHEMA
            )
        )
        .repartitionById(len(run_starts) + 1, "run")
        .sortWithinPartitions("run", "doc_id", "ids")
        .mapInArrow(process_blocks, schema)
    )


def _doc_sort_key() -> Column:
    return coalesce("doc_id", lit(_NULL_ID_RANK))


def _run_starts(ids_df: DataFrame, layout: StreamLayout) -> np.ndarray:
    """Return the starting id of each run after the first, by hash-sampling a few ids per run.

    A hot id is sampled many times, so it starts several runs.
    """
    docs_per_run = max(
        layout.run_documents, math.ceil(ids_df.count() / layout.max_runs)
    )
    stride = math.ceil(docs_per_run / _SAMPLED_IDS_PER_RUN)
    counts_df = ids_df.groupBy(_doc_sort_key().alias("rank")).count()
    draws_sql = f"(count + pmod(xxhash64(rank), {stride})) DIV {stride} AS draws"
    sampled = (
        counts_df.selectExpr("rank", draws_sql)
        .filter("draws > 0")
        .toArrow()
        .sort_by("rank")
    )
    step = math.ceil(docs_per_run / stride)
    return np.repeat(sampled["rank"].to_numpy(), sampled["draws"].to_numpy())[
        step::step
    ]


def _with_duplicate_counts(texts_df: DataFrame, run_starts: np.ndarray) -> DataFrame:
    """Add a ``copies`` count, deduplicating rows for hot ids (those that start several runs)."""
    single_copy_df = texts_df.withColumn("copies", lit(1).cast("bigint"))
    sort_keys, run_counts = np.unique(run_starts, return_counts=True)
    if hot_keys := sort_keys[run_counts > 1].tolist():
        is_hot = _doc_sort_key().isin(hot_keys)
        return single_copy_df.filter(~is_hot).union(
            texts_df.filter(is_hot).groupBy(*texts_df.columns).count()
        )
    return single_copy_df


def _encode_batch(
    batch: pa.RecordBatch, encoder: Encoder, run_starts: np.ndarray, end_id: int
) -> pa.RecordBatch:
    token_ids = encoder.encode(batch["text"])
    values = np.insert(token_ids.values, token_ids.bounds[1:], end_id)
    terminated_ids = Ragged(
        values, token_ids.bounds + np.arange(len(token_ids.bounds))
    ).to_arrow()
    sort_keys = batch["doc_id"].fill_null(_NULL_ID_RANK).to_numpy()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "ids": terminated_ids,
            "copies": batch["copies"],
            "first_run": np.searchsorted(run_starts, sort_keys),
            "last_run": np.searchsorted(run_starts, sort_keys, "right"),
        }
    )


def _distribute_to_runs(encoded_df: DataFrame) -> DataFrame:
    """Spread each row's ``copies`` round-robin over its id's runs, offset by its token hash."""
    num_runs = col("last_run") - col("first_run") + 1
    slot = col("turn")
    slots = explode(sequence(lit(0), least("copies", num_runs) - 1))
    run = col("first_run") + (crc32("ids") + slot) % num_runs
    copies = call_function("div", col("copies") - slot - 1, num_runs) + 1
    return encoded_df.withColumn("turn", slots).select(
        run.cast("int").alias("run"), "doc_id", "ids", copies.alias("copies")
    )


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, max_tokens: int
) -> Iterator[TokenBlock]:
    def build_block(
        run: int, offset: int, documents: list[tuple[int | None, bytes]]
    ) -> TokenBlock:
        doc_ids, token_bytes = zip(*documents)
        tokens = Ragged.from_arrow(pa.array(token_bytes, pa.large_binary()), id_type)
        return TokenBlock(run, offset, pa.array(doc_ids, pa.int64()), tokens)

    counted_rows = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    rows = (copy for *row, copies in counted_rows for copy in repeat(row, copies))
    for run, documents in groupby(rows, itemgetter(0)):
        offset, buffered_tokens, buffer = 0, 0, []
        for _, doc_id, token_bytes in documents:
            num_tokens = len(token_bytes) // id_type.itemsize
            if buffer and buffered_tokens + num_tokens > max_tokens:
                yield build_block(run, offset, buffer)
                offset, buffered_tokens, buffer = offset + buffered_tokens, 0, []
            buffer.append((doc_id, token_bytes))
            buffered_tokens += num_tokens
        yield build_block(run, offset, buffer)

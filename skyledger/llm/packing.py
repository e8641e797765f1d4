"""Pack documents into training sequences while preserving their order.

Within each block of the token stream, dynamic programming selects the split points that minimise
padding plus the penalties for splitting documents. A split's best predecessor is a sliding-window
minimum, which a monotonic queue provides in constant time.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from skyledger.llm.encoding import Encoder
from skyledger.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    list_array,
    concat_ranges,
    struct_array,
)
from skyledger.llm.token_stream import TokenBlock, StreamLayout, map_token_blocks

# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
_SENTENCE_TERMINATORS = (".", "!", "?", "…")
_CLOSING_PUNCTUATION = "\"')]»”’"
_ID_BYTES = 4
_RUN_SHIFT = 40
_SEQUENCES_PER_BATCH = 256
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingRules:
    """Sequence length and split penalties, with penalties measured in padding tokens.

    Splitting between documents has no penalty. A sentence is split only if it is longer than
    ``long_sentence``, at a multiple of ``cut_stride`` tokens from its start. If
    ``pad_powers_of_two`` is False, sequences whose length is a power of two are left unpadded.
    """

    max_tokens: int = 2048
    sentence_cut_penalty: int = 16
    mid_sentence_penalty: int = 64
    long_sentence: int = 128
    cut_stride: int = 8
    pad_id: int = 0
    pad_powers_of_two: bool = True


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    rules: PackingRules = PackingRules(),
    layout: StreamLayout = StreamLayout(),
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and pack in ascending document id order.

    Returns one row per sequence:

    - ``sequence_id`` is deterministic and monotonically increasing, but not consecutive;
    - ``token_ids`` holds little-endian 32-bit ids: ``n_tokens`` tokens followed by padding;
    - ``pieces`` maps tokens to their source documents: each piece has ``length`` tokens, begins at
      ``offset`` in the sequence and at ``start`` in document ``doc_id``, whose total token count
      is ``doc_tokens``.

    Every token belongs to exactly one piece, regardless of document length. A null or empty text
    produces only ``eos_id``. Null document ids sort first, and rows with duplicate ids are all
    packed in a deterministic order. Ties between split points go to the later one. Other columns
    are ignored, and empty input produces no sequences.
    """
    encoder = Encoder(tokenizer_path)
    sentence_ends = SentenceEnds.of(encoder)

    def pack_block(block: TokenBlock) -> Iterator[pa.RecordBatch]:
        positions, penalties = find_candidate_splits(block.tokens, sentence_ends, rules)
        splits = find_optimal_splits(positions, penalties, rules.max_tokens)
        for start in range(0, len(splits) - 1, _SEQUENCES_PER_BATCH):
            yield _build_sequence_batch(
                block, splits[start : start + _SEQUENCES_PER_BATCH + 1], rules
            )

    return map_token_blocks(docs, encoder, eos_id, layout, pack_block, _SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``token_ids``."""
    pieces_df = sequences.select("sequence_id", "token_ids", inline("pieces"))
    byte_offset, byte_length = (
        _ID_BYTES * col(name).cast("int") for name in ("offset", "length")
    )
    return pieces_df.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, byte_length)
    )


@dataclass(frozen=True)
class SentenceEnds:
    """Lookup tables for sentence boundary detection, indexed by token id."""

    ends_line: np.ndarray
    ends_with_mark: np.ndarray
    starts_with_space: np.ndarray

    @classmethod
    def of(cls, encoder: Encoder) -> "SentenceEnds":
        texts = [
            encoder.tokenizer.decode([token_id])
            for token_id in range(encoder.vocabulary_size)
        ]
        return cls(
            np.array([text.endswith("\n") for text in texts]),
            np.array(
                [
                    text.rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS)
                    for text in texts
                ]
            ),
            np.array([text.startswith(" ") for text in texts]),
        )

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return positions after a newline or between sentence-ending punctuation and a space."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_sentence_end = (
            self.ends_with_mark[prev_ids] & self.starts_with_space[next_ids]
        )
        return np.flatnonzero(is_sentence_end | self.ends_line[prev_ids]) + 1


def find_candidate_splits(
    tokens: Ragged, sentence_ends: SentenceEnds, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted candidate split positions, at most ``max_tokens`` apart, and their penalties."""
    penalty_at = np.full(len(tokens.values) + 1, -1, np.int32)
    penalty_at[sentence_ends.positions(tokens.values)] = rules.sentence_cut_penalty
    penalty_at[tokens.bounds] = 0

    boundaries = np.flatnonzero(penalty_at >= 0)
    stride = min(rules.cut_stride, rules.max_tokens)
    for sentence_index in np.flatnonzero(
        np.diff(boundaries) > min(rules.long_sentence, rules.max_tokens)
    ):
        mid_sentence_splits = slice(
            boundaries[sentence_index] + stride, boundaries[sentence_index + 1], stride
        )
        penalty_at[mid_sentence_splits] = rules.mid_sentence_penalty
    positions = np.flatnonzero(penalty_at >= 0)
    return positions, penalty_at[positions]


def find_optimal_splits(
    positions: np.ndarray, penalties: np.ndarray, max_tokens: int
) -> np.ndarray:
    """Return the minimum-cost splits from the first to last position, at most ``max_tokens`` apart.

    Total padding up to a split is ``max_tokens`` per sequence minus the number of tokens so far,
    which is the same for every path to that split. Each sequence therefore costs ``max_tokens``
    plus its split penalty, and the best predecessor is the lowest-cost split within ``max_tokens``.
    """
    offsets = positions.tolist()
    step_costs = (penalties + max_tokens).tolist()
    costs = [0] * len(offsets)
    predecessors = [0] * len(offsets)
    # Monotonic queue of candidates in the sliding window, in strictly increasing order of cost.
    queue = deque([0])
    for i in range(1, len(offsets)):
        window_start = offsets[i] - max_tokens
        while offsets[queue[0]] < window_start:
            queue.popleft()
        best_predecessor = predecessors[i] = queue[0]
        cost = costs[i] = costs[best_predecessor] + step_costs[i]
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    path = [len(offsets) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def _build_sequence_batch(
    block: TokenBlock, splits: np.ndarray, rules: PackingRules
) -> pa.RecordBatch:
    """Build a record batch with one sequence for each pair of consecutive split points."""
    bounds = block.tokens.bounds
    lengths = np.diff(splits)
    piece_bounds = np.union1d(
        splits, bounds[(bounds > splits[0]) & (bounds < splits[-1])]
    )
    starts = piece_bounds[:-1]
    doc_indexes = np.searchsorted(bounds, starts, "right") - 1
    pieces = struct_array(
        doc_id=block.doc_ids.take(doc_indexes),
        start=starts - bounds[doc_indexes],
        length=np.diff(piece_bounds),
        doc_tokens=bounds[doc_indexes + 1] - bounds[doc_indexes],
        offset=starts - splits[np.searchsorted(splits, starts, "right") - 1],
    )

    is_padded = (np.bitwise_count(lengths) > 1) | rules.pad_powers_of_two
    padded_bounds = lengths_to_bounds(np.where(is_padded, rules.max_tokens, lengths))
    padded_ids = np.full(padded_bounds[-1], rules.pad_id, "<u4")
    padded_ids[concat_ranges(padded_bounds[:-1], lengths)] = block.tokens.values[
        splits[0] : splits[-1]
    ]
    return pa.record_batch(
        {
            "sequence_id": (block.run << _RUN_SHIFT) + block.run_offset + splits[:-1],
            "n_tokens": lengths,
            "token_ids": Ragged(padded_ids, padded_bounds).to_arrow(),
            "pieces": list_array(pieces, np.searchsorted(piece_bounds, splits)),
        }
    )

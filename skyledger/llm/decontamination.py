"""Detect benchmark contamination in training documents, including edited and partial copies.

Both sides are normalised by lowercasing and collapsing non-word characters to a single space. The
benchmark is broadcast in bounded-size blocks and the corpus is scanned once per block, without a
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, size, sort_array

from skyledger.llm.qgrams import SEPARATOR, PassageIndex
from skyledger.llm.ragged import Ragged
from skyledger.llm.tasks import apply_text_udf, unique_column_name, sanitise_text
from skyledger.llm.texts import WORD, classify_characters, code_points, lower_case
from skyledger.warehouse import checkpoint

_LEAK_FIELDS = ("item_id", "item_start", "item_end", "edits", "doc_end")
_LEAKS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
)
_LEAKS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
# Maps a window's offset in its passage to the [edit distance, end offset] of its best match.
_Copies = dict[int, list[int]]


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds, with lengths measured in normalised characters.

    A document is contaminated if it matches a window of a benchmark item with at most
    ``max_edit_percent`` of it edited. The limit is lowered for short windows so that at least one
    q-gram stays intact. Windows are ``window_chars`` long (about thirteen words by default); a
    shorter item is a single window. The window stride is small enough to detect an exact match of
    the window length minus the edit budget at any offset in the item. Items shorter than
    ``min_chars`` are ignored because they would match by chance.

    Items are indexed as passages of up to ``passage_chars`` that overlap by one window. Each
    broadcast contains at most ``block_passages`` passages.
    """

    window_chars: int = 78
    max_edit_percent: int = 10
    min_chars: int = 24
    q: int = 8
    passage_chars: int = 400
    block_passages: int = 2**13

    def __post_init__(self) -> None:
        if not self.q <= self.window_chars < self.passage_chars:
            raise ValueError(
                "a window must hold a q-gram and be shorter than a passage"
            )

    def edit_budget(self, length: int) -> int:
        """Return the maximum edit distance per window for a passage of the given length."""
        window_size = min(length, self.window_chars)
        return min(
            window_size * self.max_edit_percent // 100, window_size // self.q - 1
        )


@dataclass(frozen=True)
class Passage:
    """A normalised chunk of a benchmark item, with each character's offset in the original text."""

    item_id: int | None
    characters: np.ndarray
    origins: np.ndarray


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Search each full ``text`` for benchmark passages and add ``contaminated`` and ``leaks``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak contains the item id, the
    span from the first to the last matched window of a passage (``item_start``, ``item_end``), the
    minimum edit distance across those windows (``edits``), and the document offset where the last
    window's best match ends (``doc_end``; ties go to the earliest). Offsets are in code points.

    Null or empty texts on either side produce no matches, nor does an empty benchmark. Benchmark
    items are deduplicated, and a null ``item_id`` is reported as null. Document rows are searched
    independently, including duplicates. Existing ``contaminated`` and ``leaks`` columns are
    overwritten; all other columns are preserved.
    """
    leaks_df = _with_leaks(docs, benchmark, rules, "leaks")
    return leaks_df.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Filter out the rows that ``find_leaks`` would flag, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _with_leaks(docs, benchmark, rules, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def split_into_passages(
    item_id: int | None, text: str, rules: LeakRules
) -> Iterator[Passage]:
    """Normalise a benchmark item and split it into overlapping passages."""
    characters, source_offsets = _normalise_with_offsets(code_points(pa.array([text])))
    length = len(source_offsets) - int(characters.values[-1:].tolist() == [ord(" ")])
    if length < max(rules.min_chars, rules.q):
        return
    stride = rules.passage_chars - rules.window_chars
    for start in range(0, max(length - rules.window_chars, 1), stride):
        span = slice(start, min(start + rules.passage_chars, length))
        yield Passage(
            item_id, characters.values[span], source_offsets[span].astype(np.int32)
        )


class _PassageBlockSearcher:
    """Searches texts for approximate matches against one block of passages."""

    def __init__(self, passages: list[Passage], rules: LeakRules):
        self._sources = [(passage.item_id, passage.origins) for passage in passages]
        self._window = rules.window_chars
        characters = [passage.characters for passage in passages]
        edit_budgets = [rules.edit_budget(len(passage)) for passage in characters]
        self._index = PassageIndex(
            characters, edit_budgets, rules.q, rules.window_chars
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        original = code_points(texts)
        normalised, source_offsets = _normalise_with_offsets(original)
        gap = self._index.gap
        concatenated = np.insert(
            normalised.values, np.repeat(normalised.bounds[1:], gap), SEPARATOR
        )
        starts = normalised.bounds[:-1] + gap * np.arange(len(normalised))

        best_matches: list[dict[int, _Copies]] = [{} for _ in range(len(normalised))]
        for matches in self._index.search(concatenated):
            rows = np.searchsorted(starts, matches.ends) - 1
            last_indexes = (
                np.minimum(matches.ends - gap * rows, normalised.bounds[rows + 1]) - 1
            )
            doc_ends = source_offsets[last_indexes] - original.bounds[rows] + 1
            match_records = np.column_stack(
                [rows, matches.passages, matches.offsets, matches.edits, doc_ends]
            )
            for row, passage_id, offset, *candidate in match_records.tolist():
                window_matches = best_matches[row].setdefault(passage_id, {})
                window_matches[offset] = min(
                    window_matches.get(offset, candidate), candidate
                )
        return pa.array(
            [
                list(starmap(self._leak, doc_matches.items()))
                for doc_matches in best_matches
            ],
            _LEAKS_ARROW_TYPE,
        )

    def _leak(self, passage_id: int, window_matches: _Copies) -> tuple[int | None, ...]:
        item_id, source_offsets = self._sources[passage_id]
        first_offset = min(window_matches)
        last_offset = max(window_matches)
        matched_offsets = source_offsets[first_offset : last_offset + self._window]
        edits = min(window_matches.values())[0]
        doc_end = window_matches[last_offset][1]
        return (
            item_id,
            int(matched_offsets[0]),
            int(matched_offsets[-1]) + 1,
            edits,
            doc_end,
        )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, output_col: str
) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("bigint"), sanitise_text()
    ).distinct()
    passages = (
        passage
        for item in items_df.toLocalIterator()
        for passage in split_into_passages(*item, rules)
    )
    blocks = iter(lambda: list(islice(passages, rules.block_passages)), [])
    leaks_df = docs.withColumn(output_col, array().cast(_LEAKS_SCHEMA))
    for block_index, block in enumerate(blocks):
        # Checkpoint between scans so that each executor holds only one block at a time.
        leaks_df = checkpoint(leaks_df) if block_index else leaks_df
        block_leaks = apply_text_udf(
            docs.sparkSession, _PassageBlockSearcher(block, rules), _LEAKS_SCHEMA
        )
        leaks_df = leaks_df.withColumn(
            output_col, sort_array(concat(output_col, block_leaks))
        )
    return leaks_df


def _normalise_with_offsets(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return lowercased words with at most one space after each, and per-character source offsets."""
    in_word = classify_characters(texts.values) == WORD
    follows_word = np.concatenate([[False], in_word])
    follows_word[texts.bounds] = False
    source_offsets = np.flatnonzero(in_word | follows_word[:-1])
    lowercased = lower_case(texts.values[source_offsets])
    characters = np.where(in_word[source_offsets], lowercased, np.uint32(ord(" ")))
    return (
        Ragged(characters, np.searchsorted(source_offsets, texts.bounds)),
        source_offsets,
    )

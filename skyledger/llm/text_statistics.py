"""Exact word, symbol and repetition counts for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.ragged import Ragged, lengths_to_bounds, bounds_to_row_indexes
from skyledger.llm.texts import find_runs, window_start_mask

# The ASCII whitespace that separates words, and the symbols that indicate leftover markup or spam.
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

_IN_WORD = ~np.isin(np.arange(256), list(WHITE_SPACE))
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts for each text. Words and lines are compared byte for byte, not by hash."""
    raw = Ragged.from_arrow(texts)
    in_word = _IN_WORD.take(raw.values)
    is_char_start = (raw.values & 0xC0) != 0x80
    words = find_runs(in_word, raw.bounds)
    word_bytes = Ragged(
        raw.values[in_word], lengths_to_bounds(words.ends - words.starts)
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": Ragged(in_word & is_char_start, raw.bounds).sums(),
        "n_symbols": Ragged(_IS_SYMBOL.take(raw.values), raw.bounds).sums(),
        "n_dup_lines": _count_duplicate_lines(raw, words.starts),
        "n_repeat_words": _count_words_in_repeated_ngrams(
            _factorise(word_bytes.to_arrow()), words.bounds
        ),
    }


def _count_duplicate_lines(raw: Ragged, word_starts: np.ndarray) -> np.ndarray:
    in_line = raw.values != ord("\n")
    lines = find_runs(in_line, raw.bounds)
    line_bytes = Ragged(
        raw.values[in_line], lengths_to_bounds(lines.ends - lines.starts)
    )
    has_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(
        word_starts, lines.starts
    )
    keys = bounds_to_row_indexes(lines.bounds) << 32 | _factorise(line_bytes.to_arrow())
    distinct, counts = np.unique(keys[has_word], return_counts=True)
    return np.bincount(distinct >> 32, counts - 1, len(raw)).astype(np.int64)


def _count_words_in_repeated_ngrams(
    word_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count each text's words in repeated n-grams, pruning unique prefixes one word at a time."""
    starts = np.flatnonzero(window_start_mask(bounds, _REPEAT_WINDOW))
    ngram_ids = bounds_to_row_indexes(bounds)[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = _factorise(pa.array(ngram_ids << 32 | word_ids[starts + offset]))
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[starts + offset] = True
    return Ragged(covered, bounds).sums()


def _factorise(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)

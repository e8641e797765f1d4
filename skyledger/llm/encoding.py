"""Encode text to the same token ids as the ``tokenizers`` library, using a per-worker cache."""

import json
import os
from functools import cached_property
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.pretokens import (
    MAX_KEY_BYTES,
    PLAIN_LETTERS,
    PretokenSplitter,
    PretokenTable,
    build_table_keys,
)
from skyledger.llm.ragged import Ragged, lengths_to_bounds
from skyledger.llm.tasks import iter_text_slices

# Maximum number of pre-tokens cached per worker (about 100 MB) before the cache is cleared.
CACHE_ENTRIES = 2**21
_IDS_PER_ENTRY = 8
_LIBRARY_CALL_BYTES = 2**11


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


class Encoder:
    """A tokenizer wrapper that encodes without adding special tokens, truncating or padding.

    The tokenizer file is read on the driver. Only its contents are serialised to the workers, each
    of which builds its own tokenizer and cache.
    """

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache_entries = cache_entries

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_cache_entries": self._cache_entries}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def cutter(self) -> PretokenSplitter:
        return PretokenSplitter(json.loads(self._definition))

    @cached_property
    def vocabulary_size(self) -> int:
        return max(self.tokenizer.get_vocab().values()) + 1

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")

    @cached_property
    def _cache(self) -> "_IdCache":
        return _IdCache(self._cache_entries, self.id_type)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from plain-word characters to their normalised, pre-tokenized form."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalize = str if normalizer is None else normalizer.normalize_str

        def pretokenize(word: str) -> str:
            [(pretoken, _)] = pre_tokenizer.pre_tokenize_str(normalize(word))
            return pretoken

        letter_map = {letter: pretokenize(letter) for letter in PLAIN_LETTERS}
        return str.maketrans(letter_map | {" ": pretokenize(" a").removesuffix("a")})

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        pretokens, bounds = self.cutter.cut(texts)
        dict_encoded = pc.dictionary_encode(pretokens)
        ids = self.encode_pretokens(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.bounds[bounds])

    def encode_pretokens(self, pretokens: pa.Array) -> Ragged:
        """Return token ids for distinct pre-tokens, calling the tokenizer on cache misses."""
        keys = build_table_keys(pretokens)
        is_cached, cached_ids = self._cache.get(keys)
        cache_misses = pretokens.filter(~is_cached)
        is_plain = self.cutter.is_plain_word(cache_misses)
        plain_words = cache_misses.filter(is_plain)
        other_pretokens = cache_misses.filter(~is_plain)
        new_ids = _merge_by_mask(
            is_plain, self._ask_model(plain_words), self._ask_library(other_pretokens)
        )
        cacheable_indexes = np.flatnonzero(
            pc.binary_length(cache_misses).to_numpy() <= MAX_KEY_BYTES
        )
        self._cache.put(
            keys[~is_cached][cacheable_indexes], new_ids.take(cacheable_indexes)
        )
        return _merge_by_mask(is_cached, cached_ids, new_ids)

    def _ask_model(self, words: pa.Array) -> Ragged:
        """Encode plain words directly, skipping the pre-tokenization that dominates their cost."""
        tokenize = self.tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids, bounds = [], [0]
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            ids += map(get_id, tokenize(word.translate(self._spellings)))
            bounds.append(len(ids))
        return Ragged(np.array(ids, self.id_type), np.array(bounds, np.int64))

    def _ask_library(self, pretokens: pa.Array) -> Ragged:
        ids, lengths = [], [np.empty(0, np.int64)]
        for batch in iter_text_slices(pretokens.cast(pa.string()), _LIBRARY_CALL_BYTES):
            words = batch.to_numpy(zero_copy_only=False).tolist()
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        return Ragged(
            np.array(ids, self.id_type), lengths_to_bounds(np.concatenate(lengths))
        )


class _IdCache:
    """A cache of token ids keyed by pre-token, backed by fixed-size arrays."""

    def __init__(self, capacity: int, id_type: np.dtype):
        self._table = PretokenTable(capacity)
        id_buffer = np.zeros(capacity * _IDS_PER_ENTRY, id_type)
        self._ids = Ragged(id_buffer, np.zeros(capacity + 1, np.int64))

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return a mask of cache hits and the token ids for those hits."""
        entry_indexes = self._table.find(keys)
        return entry_indexes >= 0, self._ids.take(entry_indexes[entry_indexes >= 0])

    def put(self, keys: np.ndarray, ids: Ragged) -> None:
        """Insert new entries, or clear the cache instead if they do not fit."""
        start = self._table.size
        end = self._table.size + len(keys)
        bounds = self._ids.bounds[start] + ids.bounds
        if end > self._table.capacity or bounds[-1] > len(self._ids.values):
            self._table = PretokenTable(self._table.capacity)
            return
        self._table.add(keys)
        self._ids.values[bounds[0] : bounds[-1]] = ids.values
        self._ids.bounds[start : end + 1] = bounds


def _merge_by_mask(mask: np.ndarray, true_rows: Ragged, false_rows: Ragged) -> Ragged:
    """Interleave both inputs in order, taking from ``true_rows`` where ``mask`` is true."""
    lengths = np.concatenate([true_rows.lengths, false_rows.lengths])
    combined = Ragged(
        np.concatenate([true_rows.values, false_rows.values]),
        lengths_to_bounds(lengths),
    )
    return combined.take(
        np.where(mask, np.cumsum(mask), len(true_rows) + np.cumsum(~mask)) - 1
    )

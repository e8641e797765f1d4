"""Vectorised pre-tokenization and a hash table for pre-token lookups.

A BPE tokenizer splits text into pre-tokens and encodes each independently, so a pre-token's ids can
be cached instead of recomputed. Text is split only where the surrounding bytes guarantee that the
tokenizer would also split. Otherwise, adjacent pre-tokens stay together and are looked up as a
single key, which produces the same ids.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.ragged import Ragged
from skyledger.llm.texts import hashes_to_buckets, mix_hashes

# Normalisers and word pattern that the split rules are valid for, in tokenizer config format.
_KNOWN_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_KNOWN_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Common Latin, Greek and Cyrillic letters. Supported normalisers map each to a letter in isolation.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øį", "ıž", "άώ", "Ая")
PLAIN_LETTERS = "".join(
    chr(code_point)
    for first, last in _LETTER_RANGES
    for code_point in range(ord(first), ord(last) + 1)
)
_PLAIN_WORD_PATTERN = f"^ ?[{PLAIN_LETTERS}]+$"
_CUT_BEFORE, _CUT_BETWEEN = 1, 2

_KEY_WORDS = 3
# A key stores the pre-token's bytes, with the last byte reserved for its length.
MAX_KEY_BYTES = 8 * _KEY_WORDS - 1
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class PretokenSplitter:
    """Splits texts for a tokenizer config, leaving them whole if its pre-tokenizer is unsupported."""

    def __init__(self, config: dict):
        rules = np.zeros((256, 256), np.uint8)
        if _has_supported_pretokenizer(config):
            alphanumeric = list((string.ascii_letters + string.digits).encode())
            punctuation = list(string.punctuation.encode())
            whitespace = list(b" \t\n\r")
            lead_bytes = [
                byte
                for byte in range(0xC2, 0xF5)
                if byte not in _UNICODE_SPACE_LEAD_BYTES
            ]
            rules[ord(" "), alphanumeric + punctuation + lead_bytes] = _CUT_BEFORE
            rules[np.ix_(alphanumeric, punctuation + whitespace)] = _CUT_BETWEEN
            rules[np.ix_(punctuation, whitespace)] = _CUT_BETWEEN
            for token in config["added_tokens"]:
                for left, right in pairwise(token["content"].encode()):
                    rules[left, right] = 0
        self._rule_of_pair = rules.ravel()
        self._knows_words = rules.any() and not any(
            token["content"].isalpha() for token in config["added_tokens"]
        )

    def is_plain_word(self, pretokens: pa.Array) -> np.ndarray:
        """Flag letter-only pre-tokens (optional leading space) that the tokenizer never pre-splits."""
        matches = pc.match_substring_regex(
            pretokens.cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        return matches.to_numpy(zero_copy_only=False) & self._knows_words

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat, ordered array of pre-tokens and each text's bounds within it."""
        raw = Ragged.from_arrow(texts)
        rules = self._rule_of_pair.take(
            raw.values[:-1].astype(np.uint16) << 8 | raw.values[1:]
        )
        is_split = np.zeros(len(raw.values) + 1, bool)
        is_split[:-2] = rules == _CUT_BEFORE
        is_split[1:-1] |= rules == _CUT_BETWEEN
        is_split[raw.bounds] = True
        splits = np.flatnonzero(is_split)
        return Ragged(raw.values, splits).to_arrow(), np.searchsorted(
            splits, raw.bounds
        )


class PretokenTable:
    """An open-addressing hash table indexing up to ``capacity`` short pre-tokens by exact bytes."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.size = 0
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._slots = np.full(2**self._bits, -1, np.int32)
        self._keys = np.zeros((max(capacity, 1), _KEY_WORDS), np.uint64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's entry index, or -1 if it is not found."""
        entry_indexes = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            slot_entries = self._slots[slots]
            differences = self._keys.take(slot_entries, axis=0) ^ keys.take(
                pending, axis=0
            )
            is_collision = (slot_entries >= 0) & (
                np.bitwise_or.reduce(list(differences.T)) != 0
            )
            entry_indexes[pending] = slot_entries
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        return entry_indexes

    def add(self, keys: np.ndarray) -> None:
        """Insert distinct new keys of at most ``MAX_KEY_BYTES``, assigning sequential indexes."""
        entry_indexes = np.arange(self.size, self.size + len(keys))
        self._keys[entry_indexes] = keys
        self.size += len(keys)
        slots = self._home_slots(keys)
        while len(entry_indexes):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = entry_indexes[is_free]
            is_collision = self._slots[slots] != entry_indexes
            entry_indexes = entry_indexes[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0]
        for word in keys.T[1:]:
            hashes = mix_hashes(hashes) + word
        return hashes_to_buckets(hashes, self._bits)


def build_table_keys(pretokens: pa.Array) -> np.ndarray:
    """Build a fixed-width key per pre-token. Oversized pre-tokens never match a stored key."""
    raw = Ragged.from_arrow(pretokens)
    padded = np.concatenate([raw.values, np.zeros(8 * _KEY_WORDS, np.uint8)])
    word_at_byte = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = np.minimum(raw.lengths, MAX_KEY_BYTES)
    keys = np.empty((len(raw), _KEY_WORDS), np.uint64)
    for word_index in range(_KEY_WORDS):
        byte_masks = _LOW_BYTE_MASKS.take(lengths - 8 * word_index, mode="clip")
        keys[:, word_index] = (
            word_at_byte[raw.bounds[:-1] + 8 * word_index] & byte_masks
        )
    keys[:, -1] |= np.minimum(raw.lengths, MAX_KEY_BYTES + 1).astype(
        np.uint64
    ) << np.uint64(56)
    return keys


def _has_supported_pretokenizer(config: dict) -> bool:
    """Return whether the config is a byte-level tokenizer compatible with ``PretokenSplitter``."""
    *split_steps, last_step = _get_pipeline_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    has_known_pattern = split_steps == (
        [] if last_step.get("use_regex", True) else [_KNOWN_WORD_SPLIT]
    )
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    needs_context = any(
        any(token[flag] for flag in ("single_word", "lstrip", "rstrip"))
        or (token["normalized"] and normalizers)
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    has_known_normalizers = all(step in _KNOWN_NORMALIZERS for step in normalizers)
    return has_known_pattern and has_known_normalizers and not needs_context


def _get_pipeline_steps(component: dict | None, key: str) -> list[dict]:
    if component is None:
        return []
    return component[key] if component["type"] == "Sequence" else [component]

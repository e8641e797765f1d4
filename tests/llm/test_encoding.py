"""Test cached encoding and token counting against full-text encoding by the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import token_counts
from skyledger.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from skyledger.llm.encoding import Encoder, resolve_tokenizer_path
from skyledger.llm.pretokens import MAX_KEY_BYTES, PretokenTable, build_table_keys
from skyledger.llm.token_counts import build_counter, count_tokens
from tests.builders import values
from tests.llm.samples import (
    create_docs_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

# Characters and substrings that tokenizer regexes or normalisers treat specially.
FRAGMENTS = [
    *"aZ1.!<|>='sé中ΣİßÄ² \n\t\r\v\x00\x1c\x85\xa0̸́ ᠎  　",
    *[
        "  ",
        " ",
        "'re",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "\U0001f327",
        "x" * 22,
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


def split_token_ids(ids) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids.values, ids.bounds[1:-1])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_when_cache_overflows(name):
    encoder = Encoder(resolve_tokenizer_path(name), cache_entries=256)
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=600, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert split_token_ids(encoder.encode(pa.array(texts))) == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_for_european_characters(name):
    texts = [f" {chr(code_point)} a{chr(code_point)}B" for code_point in range(0x530)]
    encoder = Encoder(resolve_tokenizer_path(name))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert split_token_ids(encoder.encode(pa.array(texts))) == expected


def test_splits_plain_text_into_individual_pretokens():
    pretokens, bounds = Encoder(resolve_tokenizer_path(BYTE_TOKENIZER)).cutter.cut(
        pa.array(["It's a café, été.", "", "Go!"])
    )
    assert pretokens.cast(pa.string()).to_pylist()[:3] == ["It", "'s", " a"]
    assert pretokens[bounds[2] :].to_pylist() == [b"Go", b"!"]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "changed.json"
    path.write_text(json.dumps(config))
    expected = Tokenizer.from_file(str(path)).encode("one, two.\nthree").ids
    assert split_token_ids(
        Encoder(str(path)).encode(pa.array(["one, two.\nthree"]))
    ) == [expected]


def test_pretoken_table_distinguishes_keys_differing_only_in_suffix():
    longest_key = b"x" * MAX_KEY_BYTES
    stored_keys = [b"a", b"a\x00", longest_key, *(str(i).encode() for i in range(997))]
    table = PretokenTable(len(stored_keys))
    table.add(build_table_keys(pa.array(stored_keys)))
    missing_keys = [b"", b"a\x00\x00", longest_key + b"x", longest_key[:-1] + b"y"]
    assert table.find(
        build_table_keys(pa.array(stored_keys + missing_keys))
    ).tolist() == [*range(1000), *[-1] * 4]


def test_counts_edge_case_rows_exactly_without_shuffle(spark, byte_tokenizer):
    docs_df = create_docs_df(
        spark, make_edge_case_rows(), "n_tokens", "n_bytes", "count"
    )
    counts_df = count_tokens(
        docs_df,
        build_counter(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), table_size=64),
    )
    rows = counts_df.collect()
    assert len(rows) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_executed_plan(counts_df)
    for row in rows:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(byte_tokenizer.encode(text)),
        )
        assert row["count"] == "mine"


def test_pretoken_table_is_bounded_and_keeps_frequent_keys_from_any_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SUMMARIES_PER_MERGE", 3)
    rng = random.Random(1)
    rows = [(doc_id, generate_text(rng, 100)) for doc_id in range(40)] + [
        (40, " tail" * 1_000)
    ]
    docs_df = create_docs_df(spark, rows).repartition(7)
    counter = build_counter(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), table_size=16
    )
    assert counter.frequent.size <= 16
    assert (
        counter.frequent.find(build_table_keys(pa.array([" tail", "."]))) >= 0
    ).all()


def test_counter_built_from_empty_input_still_counts_tokens(spark):
    counter = build_counter(
        create_docs_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert count_tokens(create_docs_df(spark, []), counter).isEmpty()
    assert values(
        count_tokens(create_docs_df(spark, [(1, "Hello, world")]), counter), "n_tokens"
    ) == [3]

import random
from dataclasses import replace

import numpy as np
import pytest

from skyledger.llm.corpus import BYTE_TOKENIZER
from skyledger.llm.encoding import resolve_tokenizer_path
from skyledger.llm.packing import (
    PackingRules,
    find_optimal_splits,
    pack_documents,
    explode_sequence_pieces,
)
from skyledger.llm.token_stream import StreamLayout
from tests.builders import values
from tests.llm.samples import create_docs_df, make_edge_case_rows, generate_text

SHORT_RUN_LAYOUT = StreamLayout(run_documents=64, block_tokens=20_000)


def pack_with_byte_tokenizer(docs_df, rules: PackingRules):
    return pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), 1, rules, SHORT_RUN_LAYOUT
    )


def get_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def plain_rows():
    rng = random.Random(1)
    return [(10 + i, generate_text(rng, rng.randrange(200))) for i in range(300)]


@pytest.mark.parametrize("seed", range(20))
def test_split_cost_matches_naive_dynamic_programming(seed):
    rng = np.random.default_rng(seed)
    positions = np.cumsum([0, *rng.integers(1, 17, 80)])
    penalties = rng.choice([0, 3, 40], len(positions))
    min_costs = [0]
    for end, penalty in zip(positions[1:], penalties[1:]):
        candidates = [
            cost + 16 - (end - start)
            for cost, start in zip(min_costs, positions)
            if end - start <= 16
        ]
        min_costs.append(min(candidates) + penalty)

    splits = find_optimal_splits(positions, penalties, 16)
    assert (
        splits[0] == 0 and splits[-1] == positions[-1] and np.diff(splits).max() <= 16
    )
    total_penalty = penalties[np.searchsorted(positions, splits[1:])].sum()
    assert (16 - np.diff(splits)).sum() + total_penalty == min_costs[-1]


def test_packs_every_token_of_edge_case_rows_once_and_in_order(
    spark, plain_rows, byte_tokenizer
):
    rows = make_edge_case_rows() + plain_rows
    docs_df = create_docs_df(spark, rows, "run", "offset", "sequence_id", "pieces")
    pieces_df = explode_sequence_pieces(
        pack_with_byte_tokenizer(docs_df, PackingRules(max_tokens=512))
    )

    documents, sequence_lengths = [], {}
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(get_token_ids(piece))

    encoded = [
        (doc_id, byte_tokenizer.encode(text or "").ids + [1]) for doc_id, text in rows
    ]
    expected = [(doc_id, len(ids), ids) for doc_id, ids in encoded]
    assert sorted(documents, key=repr) == sorted(expected, key=repr)
    first_id, *remaining_ids = [doc_id for doc_id, _, _ in documents]
    assert first_id is None and remaining_ids == sorted(remaining_ids)
    assert (
        max(sequence_lengths.values()) <= 512
        and np.mean(list(sequence_lengths.values())) > 0.95 * 512
    )


def test_packing_is_independent_of_partitioning(spark, plain_rows):
    docs_df = create_docs_df(spark, plain_rows)
    rules = PackingRules(max_tokens=256)
    assert values(pack_with_byte_tokenizer(docs_df.coalesce(1), rules)) == values(
        pack_with_byte_tokenizer(docs_df.repartition(7), rules)
    )


def test_heavily_duplicated_row_is_spread_across_tasks_regardless_of_partitioning(
    spark,
):
    rows = (
        [(50, "One two.")] * 301
        + [(50, "Three")] * 2
        + [(n, "Four") for n in range(100)]
    )
    docs_df = create_docs_df(spark, rows, "copies", "turn")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    single_partition_df, multi_partition_df = (
        pack_documents(df, tokenizer_path, 1, layout=StreamLayout(run_documents=32))
        for df in (docs_df.coalesce(1), docs_df.repartition(7))
    )
    assert values(single_partition_df) == values(multi_partition_df)
    assert max(values(multi_partition_df.selectExpr("size(pieces)"))) < 80
    expected = sorted((doc_id, 4 if text == "One two." else 2) for doc_id, text in rows)
    assert (
        values(explode_sequence_pieces(multi_partition_df), "doc_id", "length")
        == expected
    )


def test_splits_at_sentence_boundaries_only_when_it_reduces_cost(spark, byte_tokenizer):
    docs_df = create_docs_df(
        spark, [(doc_id, "One two. Three four.") for doc_id in range(3)]
    )

    def pack_and_decode(rules: PackingRules) -> list[str]:
        sequences = (
            pack_with_byte_tokenizer(docs_df, rules).orderBy("sequence_id").collect()
        )
        return [
            byte_tokenizer.decode(get_token_ids(row)[: row.n_tokens])
            for row in sequences
        ]

    # The end-of-document token (ID 1) decodes to a quotation mark in this vocabulary.
    low_penalty_rules = PackingRules(max_tokens=11, sentence_cut_penalty=2)
    assert pack_and_decode(low_penalty_rules) == [
        'One two. Three four."One two.',
        ' Three four."One two. Three four."',
    ]
    assert (
        pack_and_decode(replace(low_penalty_rules, sentence_cut_penalty=12))
        == ['One two. Three four."'] * 3
    )


def test_pads_sequences_unless_power_of_two_lengths_are_exempt(spark):
    rules = PackingRules(max_tokens=8, pad_id=99, pad_powers_of_two=False)
    four_tokens_df = create_docs_df(spark, [(1, "a b c")])
    three_tokens_df = create_docs_df(spark, [(1, "a b")])
    assert get_token_ids(pack_with_byte_tokenizer(four_tokens_df, rules).first())[
        3:
    ] == [1]
    assert get_token_ids(pack_with_byte_tokenizer(three_tokens_df, rules).first())[
        2:
    ] == [1, 99, 99, 99, 99, 99]
    assert (
        len(
            get_token_ids(
                pack_with_byte_tokenizer(
                    four_tokens_df, replace(rules, pad_powers_of_two=True)
                ).first()
            )
        )
        == 8
    )


def test_empty_input_returns_no_sequences(spark):
    assert explode_sequence_pieces(
        pack_with_byte_tokenizer(create_docs_df(spark, []), PackingRules())
    ).isEmpty()

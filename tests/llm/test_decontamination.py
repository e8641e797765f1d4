"""Tests for decontamination. All benchmark items and their perturbed copies are synthetic."""

import random

import numpy as np
import pytest

from skyledger.llm import qgrams
from skyledger.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from skyledger.llm.qgrams import PassageIndex
from tests.builders import make_df, values
from tests.llm.samples import (
    create_docs_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows past the old mill of Eastwick, and why?"


def apply_random_edits(
    rng: random.Random, characters: list, num_edits: int, alphabet
) -> list:
    edited = list(characters)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        num_removed, num_added = rng.choice([(1, 0), (0, 1), (1, 1)])
        edited[pos : pos + num_removed] = rng.choices(alphabet, k=num_added)
    return edited


def reference_substring_edit_distance(passage: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance to any substring of ``text``, using the full DP table."""
    columns = np.arange(len(text) + 1)
    costs = np.zeros_like(columns)
    for row, character in enumerate(passage, 1):
        base_costs = np.minimum(costs[:-1] + (text != character), costs[1:] + 1)
        costs = np.minimum.accumulate(np.append(row, base_costs) - columns) + columns
    return int(costs.min())


@pytest.mark.parametrize("seed", range(30))
def test_qgram_filter_and_banded_search_match_full_alignment(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 2_000 if seed % 2 else 10**9)
    rng = random.Random(seed)
    alphabet = range(97, 97 + rng.choice([3, 4, 20]))
    rules = LeakRules(window_chars=96, q=rng.choice([5, 8]))
    passages = [rng.choices(alphabet, k=rng.randint(24, 96)) for _ in range(20)]
    budgets = [rules.edit_budget(len(passage)) for passage in passages]
    text = []
    for passage, budget in zip(passages, budgets):
        text += apply_random_edits(rng, passage, budget + rng.randint(-2, 3), alphabet)
        text += rng.choices(alphabet, k=rng.choice([0, 40]))
    text, passages = np.array(text, np.uint32), [
        np.array(p, np.uint32) for p in passages
    ]

    actual: dict[int, int] = {}
    for matches in PassageIndex(passages, budgets, rules.q, rules.window_chars).search(
        text
    ):
        for passage_id, edits in zip(matches.passages.tolist(), matches.edits.tolist()):
            actual[passage_id] = min(edits, actual.get(passage_id, edits))
    distances = enumerate(
        reference_substring_edit_distance(passage, text) for passage in passages
    )
    assert actual == {
        passage_id: edits
        for passage_id, edits in distances
        if edits <= budgets[passage_id]
    }


@pytest.mark.parametrize("seed", range(10))
def test_windowed_search_matches_full_alignment(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 200 if seed % 2 else 10**9)
    monkeypatch.setattr(qgrams, "_BANDS_AT_ONCE", 7 if seed % 2 else 10**9)
    rng, window, budget = random.Random(seed), 50, 5
    alphabet = range(97, 97 + rng.choice([4, 20]))
    passages = [rng.choices(alphabet, k=rng.randint(45, 260)) for _ in range(5)]
    text = [
        c
        for passage in passages
        for c in apply_random_edits(rng, passage, len(passage) // 8, alphabet)
    ]
    text, passages = np.array(text, np.uint32), [
        np.array(p, np.uint32) for p in passages
    ]

    actual: dict[tuple[int, int], int] = {}
    for matches in PassageIndex(passages, [budget] * len(passages), 6, window).search(
        text
    ):
        for key, edits in zip(zip(matches.passages, matches.offsets), matches.edits):
            actual[key] = min(edits, actual.get(key, edits))
    distances = {
        (passage_id, offset): reference_substring_edit_distance(
            passage[offset : offset + window], text
        )
        for passage_id, passage in enumerate(passages)
        for offset in [
            *range(0, len(passage) - window, budget + 1),
            max(len(passage) - window, 0),
        ]
    }
    assert actual and actual == {
        key: edits for key, edits in distances.items() if edits <= budget
    }


def test_detects_minimum_length_excerpt_at_any_item_offset(spark):
    rules = LeakRules()
    item = "".join(random.Random(1).choices("abcdefghijklmnop", k=900))
    min_len = rules.window_chars - rules.edit_budget(len(item))
    starts = range(len(item) - min_len + 1)
    rows = [
        (n, f"xyz {item[pos : pos + n]} xyz")
        for n in (min_len, min_len - 1)
        for pos in starts
    ]
    result_df = find_leaks(
        create_docs_df(spark, rows), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert values(result_df.filter("contaminated"), "doc_id") == [min_len] * len(starts)


def test_merges_windows_of_one_excerpt_into_single_leak(spark):
    item = "".join(random.Random(1).choices("abcdefghijklmnop", k=300))
    docs = create_docs_df(spark, [(1, f"xyz {item[80:]} xyz")])
    [row] = find_leaks(docs, make_df(spark, ITEMS_SCHEMA, [(7, item)])).collect()
    assert list(map(tuple, row.leaks)) == [(7, 80, 300, 0, 224)]


def test_flags_only_exact_reformatted_edited_and_partial_copies(spark):
    rng = random.Random(1)
    item = generate_text(rng, 80)
    variants = {
        1: item,
        2: item.upper().replace(" ", " \n* "),
        3: "".join(apply_random_edits(rng, list(item), len(item) // 20, "qx")),
        4: item[100:260],
        5: item[100:160],
        6: " ".join(rng.sample(item.split(), 80)),
        7: "",
    }
    rows = [
        (n, f"{generate_text(rng, 50)} {variant} {generate_text(rng, 50)}")
        for n, variant in variants.items()
    ]
    result_df = find_leaks(
        create_docs_df(spark, rows), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert values(result_df.filter("contaminated"), "doc_id") == [1, 2, 3, 4]
    assert "Exchange" not in get_executed_plan(result_df)


def test_leak_offsets_refer_to_original_texts(spark):
    text = "\U0001f327 ... Quiz: " + QUESTION.replace("mill", "hill") + " Think."
    benchmark = make_df(spark, ITEMS_SCHEMA, [(5, f"> {QUESTION}")])
    [row] = find_leaks(create_docs_df(spark, [(1, text)]), benchmark).collect()
    assert list(map(tuple, row.leaks)) == [
        (5, 2, 1 + len(QUESTION), 1, text.index("?"))
    ]


def test_leak_detection_respects_document_boundaries(spark):
    texts = [QUESTION[:30], QUESTION[30:], QUESTION, QUESTION, "", QUESTION[3:-3]]
    docs = create_docs_df(spark, list(enumerate(texts))).coalesce(1)
    clean_df = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)]))
    assert values(clean_df, "doc_id") == [0, 1, 4]


def test_edge_case_docs_and_items_give_same_leaks_across_block_sizes(spark):
    rows = make_edge_case_rows()
    suffix = max((text or "" for _, text in rows), key=len)[-150:]
    duplicate_text = rows[4][1][:90]
    items = [
        (1, suffix),
        (None, duplicate_text),
        (None, duplicate_text),
        (2, None),
        (3, ""),
        (4, "same id"),
    ]
    benchmark = make_df(spark, ITEMS_SCHEMA, [*items, (5, "x" * 90)])
    docs = create_docs_df(spark, rows, "leaks", "contaminated", "_leaks")

    single_block_rows = values(
        find_leaks(docs, benchmark).selectExpr("doc_id", "to_json(leaks)")
    )
    multi_block_df = find_leaks(docs, benchmark, LeakRules(block_passages=2))
    assert (
        values(multi_block_df.selectExpr("doc_id", "to_json(leaks)"))
        == single_block_rows
    )
    contaminated_df = multi_block_df.filter("contaminated").selectExpr(
        "doc_id", "array_distinct(leaks.item_id)"
    )
    assert values(contaminated_df) == [(4, [None]), (4, [None]), (5, [5]), (2**62, [1])]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "_leaks") == [
        (n, "mine") for n in (None, -3, 4, 7, 8, 9)
    ]


def test_empty_inputs_return_no_leaks(spark):
    assert find_leaks(
        create_docs_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
    result_df = find_leaks(
        create_docs_df(spark, [(1, QUESTION)]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert values(result_df, "contaminated", "leaks") == [(False, [])]

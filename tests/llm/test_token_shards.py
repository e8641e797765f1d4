import random

import numpy as np
import pytest

from skyledger.llm.corpus import WORD_TOKENIZER
from skyledger.llm.encoding import resolve_tokenizer_path
from skyledger.llm.token_shards import Shard, TokenShards, write_token_shards
from skyledger.llm.token_stream import StreamLayout
from skyledger.llm.wavelet import WaveletMatrix
from tests.builders import values
from tests.llm.samples import create_docs_df, make_edge_case_rows, generate_text

SMALL_BLOCK_LAYOUT = StreamLayout(run_documents=24, block_tokens=1_000)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    doc_ids = rng.sample(range(10, 10**9), 120)
    return make_edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randrange(60))) for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "shards"
    docs_df = create_docs_df(spark, rows, "run", "ids", "start")
    write_token_shards(
        docs_df,
        str(path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        SMALL_BLOCK_LAYOUT,
    )
    return path


@pytest.fixture(scope="module")
def stored(spark, folder):
    return TokenShards(spark, str(folder)).documents().orderBy("start").collect()


@pytest.fixture(scope="module")
def stream(stored):
    return np.frombuffer(b"".join(row.token_ids for row in stored), "<u4")


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("limit", [1, 7, 2**16, 2**20])
def test_wavelet_matrix_queries_match_numpy(length, limit):
    rng = np.random.default_rng(length)
    sequence = rng.integers(0, limit, length).astype(np.uint32)
    matrix = WaveletMatrix.from_values(sequence)
    assert np.array_equal(matrix.values(), sequence)
    assert np.array_equal(matrix.access(np.arange(length)), sequence)
    for value in [*sequence[:3].tolist(), 0, limit - 1, 2 * limit, -1]:
        assert np.array_equal(
            matrix.occurrences(value), np.flatnonzero(sequence == value)
        )
        start, end = sorted(rng.integers(0, length + 1, 2))
        assert matrix.count(value, start, end) == np.sum(sequence[start:end] == value)


def test_edge_case_rows_round_trip_in_doc_id_order(rows, stored, word_tokenizer):
    expected = [
        (doc_id, word_tokenizer.encode(text or "").ids + [1]) for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in stored
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    first_id, *remaining_ids = [row.doc_id for row in stored]
    assert first_id is None and remaining_ids == sorted(remaining_ids)
    end_offsets = np.cumsum([len(tokens) for _, tokens in actual]).tolist()
    assert [(row.start, row.start + row.n_tokens) for row in stored] == list(
        zip([0, *end_offsets], end_offsets)
    )


def test_token_lookups_across_shards(spark, folder, stored, stream):
    shards = TokenShards(spark, str(folder))
    positions = [0, 999, 1000, 5_000, len(stream) - 1]
    actual = values(shards.tokens_at([-1, *positions, len(stream)]))
    assert actual == [(position, stream[position]) for position in positions]
    token_ids = [1, int(stream[0]), 49_000]
    assert dict(values(shards.counts(token_ids))) == {
        n: np.sum(stream == n) for n in token_ids
    }
    eos_occurrences = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in stored
    ]
    assert values(shards.occurrences(1)) == eos_occurrences


def test_each_shard_file_is_bounded_and_independently_readable(folder, stream):
    files = list(folder.glob("*.zstd.parquet"))
    shards = [Shard.open(str(file)) for file in files]
    assert len(shards) > 8 and sum(shard.tokens.length for shard in shards) == len(
        stream
    )
    assert all(
        shard.tokens.length <= 1_000 or len(shard.doc_ids) == 1 for shard in shards
    )
    assert all(shard.tokens.count(1) == len(shard.doc_ids) for shard in shards)
    assert max(file.stat().st_size for file in files) < 2 * max(
        s.tokens.length for s in shards
    )


@pytest.mark.parametrize("hot_id", [None, 150])
@pytest.mark.parametrize("texts", [600, 14, 1])
def test_skewed_doc_id_is_split_across_runs(spark, tmp_path, hot_id, texts):
    docs_df = create_docs_df(
        spark, [(hot_id if n % 2 else n, f"text {n % texts}") for n in range(600)]
    )
    path = str(tmp_path / "shards")
    layout = StreamLayout(run_documents=32)
    shards = write_token_shards(
        docs_df, path, resolve_tokenizer_path(WORD_TOKENIZER), 1, layout
    )
    ordered_ids = [
        doc_id for _, doc_id in values(shards.documents(), "start", "doc_id")
    ]
    assert ordered_ids == values(docs_df, "doc_id")
    assert max(values(spark.read.parquet(path).selectExpr("size(doc_ids)"))) < 80


def test_empty_input_writes_no_tokens(spark, tmp_path):
    path = str(tmp_path / "shards")
    shards = write_token_shards(
        create_docs_df(spark, []), path, resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert shards.documents().isEmpty() and shards.occurrences(1).isEmpty()


def test_write_fails_if_output_path_exists(spark, folder):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(
            create_docs_df(spark, []),
            str(folder),
            resolve_tokenizer_path(WORD_TOKENIZER),
            1,
        )

"""Token ids stored as wavelet-matrix shards, used for both training and search.

Each shard is a single-row, Zstandard-compressed Parquet file with these columns:

- ``run``, ``run_offset``, ``n_tokens``: the shard's location in the stream and its token count;
- ``doc_ids``, ``doc_tokens``: the ordered document ids and their token counts;
- ``planes``: the bit-planes, most significant bit first, as little-endian 64-bit words;
- ``ranks``: per plane, the number of set bits before each 512-bit block, as little-endian
  32-bit integers.

The bit-planes are the only copy of the token ids. Files are written through Spark, so any
Spark-supported file system works and task retries do not produce duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm.encoding import Encoder
from skyledger.llm.ragged import Ragged, lengths_to_bounds, list_array, iter_row_slices
from skyledger.llm.tasks import broadcast_value
from skyledger.llm.token_stream import TokenBlock, StreamLayout, map_token_blocks
from skyledger.llm.wavelet import BitPlane, WaveletMatrix

_SHARD_SCHEMA = (
    "run int, run_offset bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, planes array<binary>, ranks array<binary>"
)
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file. Document ``i`` spans ``[bounds[i], bounds[i + 1])``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Read a single shard file without Spark, e.g. from a training data loader."""
        return cls.from_row(pq.read_table(path).to_struct_array()[0])

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Shard":
        planes = list(
            map(BitPlane.from_bytes, row["planes"].as_py(), row["ranks"].as_py())
        )
        bounds = lengths_to_bounds(row["doc_tokens"].values.to_numpy())
        return cls(
            row["doc_ids"].values, bounds, WaveletMatrix(planes, int(bounds[-1]))
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: StreamLayout = StreamLayout(),
) -> "TokenShards":
    """Tokenize each full ``text``, append ``end_id`` and write shards to a new directory.

    Documents are sorted by ascending ``doc_id``, nulls first. Rows with duplicate ids are all
    written, in a deterministic order. A null or empty text produces only ``end_id``. Other columns
    are ignored, and empty input produces a directory with no tokens. Each shard is one ``layout``
    block, so a document is never split across shards.
    """
    encoder = Encoder(tokenizer_path)
    shards_df = map_token_blocks(
        docs, encoder, end_id, layout, _build_shard_row, _SHARD_SCHEMA
    )
    writer = shards_df.write.option("maxRecordsPerFile", 1).option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(path, compression="zstd")
    return TokenShards(docs.sparkSession, path)


class TokenShards:
    """Reader for a shard directory. Positions are zero-based token offsets in the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # Safe to collect: there is one row per run, and the layout caps the number of runs.
        tokens_by_run = dict(
            self._files.groupBy("run").agg(F.sum("n_tokens")).collect()
        )
        run_sizes = [
            tokens_by_run.get(run, 0) for run in range(max(tokens_by_run, default=0))
        ]
        self._run_starts = broadcast_value(
            spark, lengths_to_bounds(np.array(run_sizes, np.int64))
        )

    def documents(self) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32) per document."""

        def decode(shard: Shard, shard_start: int) -> Iterator[dict]:
            tokens = shard.tokens.values()
            for row_slice in iter_row_slices(shard.bounds, _TOKENS_PER_BATCH):
                bounds = shard.bounds[row_slice.start : row_slice.stop + 1]
                token_ids = Ragged(
                    tokens[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
                )
                yield {
                    "doc_id": shard.doc_ids[row_slice],
                    "start": shard_start + bounds[:-1],
                    "n_tokens": token_ids.lengths,
                    "token_ids": token_ids.to_arrow(),
                }

        return self._map(
            decode, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each in-range ``position``, reading only the runs needed."""
        requested = np.unique(np.array(positions, np.int64))
        runs = np.unique(
            np.searchsorted(self._run_starts.value, requested, "right") - 1
        )

        def look_up_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
            in_shard = requested[
                slice(
                    *np.searchsorted(
                        requested, [shard_start, shard_start + shard.tokens.length]
                    )
                )
            ]
            yield {
                "position": in_shard,
                "token_id": shard.tokens.access(in_shard - shard_start),
            }

        return self._map(
            look_up_tokens, "position bigint, token_id bigint", runs.tolist()
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token_id`` using rank queries, without decoding shards."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _shard_start: int) -> Iterator[dict]:
            counts = [shard.tokens.count(token_id) for token_id in unique_ids]
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "count": np.array(counts, np.int64),
            }

        shard_counts_df = self._map(count_tokens, "token_id bigint, count bigint")
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Find each ``position``, ``doc_id`` and document ``offset`` of a token via select queries."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions = shard.tokens.occurrences(token_id)
            doc_indexes = np.searchsorted(shard.bounds, positions, "right") - 1
            yield {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indexes),
                "offset": positions - shard.bounds[doc_indexes],
            }

        return self._map(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _map(
        self,
        func: Callable[[Shard, int], Iterator[dict]],
        schema: str,
        runs: list | None = None,
    ) -> DataFrame:
        """Build a DataFrame by applying ``func`` to each shard and its start position."""
        run_starts = self._run_starts

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    shard_start = (
                        int(run_starts.value[row["run"].as_py()])
                        + row["run_offset"].as_py()
                    )
                    yield from map(
                        pa.record_batch, func(Shard.from_row(row), shard_start)
                    )

        shards_df = (
            self._files if runs is None else self._files.filter(col("run").isin(runs))
        )
        return shards_df.mapInArrow(process_shards, schema)


def _build_shard_row(block: TokenBlock) -> Iterator[pa.RecordBatch]:
    matrix = WaveletMatrix.from_values(block.tokens.values)
    row_bounds = [0, len(block.doc_ids)]
    yield pa.record_batch(
        {
            "run": pa.array([block.run], pa.int32()),
            "run_offset": [block.run_offset],
            "n_tokens": [matrix.length],
            "doc_ids": list_array(block.doc_ids, row_bounds),
            "doc_tokens": list_array(block.tokens.lengths, row_bounds),
            "planes": [[plane.blocks.tobytes() for plane in matrix.planes]],
            "ranks": [[plane.ones_before.tobytes() for plane in matrix.planes]],
        }
    )

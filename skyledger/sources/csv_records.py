"""Split CSV files of any size into records in parallel, without a full shuffle.

Spark's CSV reader applies one header to all files, and reads a file with quoted line breaks in a
single task regardless of size. This module instead reads each input split as lines, and each task
rejoins the lines of multiline quoted fields. A first pass counts the quotes before each split.
"""

import sys
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.operators.joins import join_lookup
from skyledger.warehouse import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A chunk is either a list of complete records or one split's fragment of a record.
_WHOLE, _OPENING, _CONTINUING = range(3)
_CHUNK_SCHEMA = "file string, split long, number long, kind long, header string, records array<string>"
_CHUNK_ARROW_TYPES = {
    "file": pa.string(),
    **dict.fromkeys(["split", "number", "kind"], pa.int64()),
    "header": pa.string(),
    "records": pa.list_(pa.string()),
}


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read CSV files into rows of ``file``, ``header`` and a chunk of data ``records``.

    Records end in LF or CRLF; a file's last record may also end in CR or be unterminated. Blank
    lines and blank files are skipped. The result is checkpointed, so it can be read repeatedly.
    """
    lines_df = spark.read.text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
        "_metadata.file_block_length < _metadata.file_size AS is_divided",
    )
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    multi_split_df = lines_df.filter("is_divided")
    quote_counts_df = multi_split_df.groupBy("file", "split").agg(
        F.sum(quote_count).alias("quotes")
    )
    preceding_quotes = F.sum("quotes").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("quotes")
    # Collects one row per split, and only for files that span multiple splits.
    splits = quote_counts_df.select(
        "file", "split", preceding_quotes % 2 == 1
    ).collect()
    splits_in_quotes = {(file, split) for file, split, in_quotes in splits if in_quotes}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_chunks(batches, splits_in_quotes)

    chunks_df = checkpoint(
        lines_df.drop("is_divided").mapInArrow(parse_partition, _CHUNK_SCHEMA)
    )
    chunks_df = chunks_df.withColumn("has_header", col("number") == 0)
    if splits:
        is_multi_split = col("file").isin({row.file for row in splits})
        chunks_df = chunks_df.filter(~is_multi_split).unionByName(
            _merge_across_splits(chunks_df.filter(is_multi_split))
        )
    records = F.slice("records", col("has_header").cast("int") + 1, size("records"))
    return chunks_df.select("file", "header", records.alias("records"))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], splits_in_quotes: Collection[tuple[str, int]]
) -> Iterator[pa.RecordBatch]:
    for split_key, group in groupby(_iter_lines_by_split(batches), itemgetter(0)):
        header = None
        chunks = _assemble_records(
            map(itemgetter(1), group), split_key in splits_in_quotes
        )
        for chunk_index, (kind, records) in enumerate(
            chunk for chunk in chunks if len(chunk[1])
        ):
            header = header or records[0].as_py()
            records_array = pa.ListArray.from_arrays([0, len(records)], records)
            columns = [[value] for value in (*split_key, chunk_index, kind, header)]
            yield pa.record_batch(
                [*columns, records_array], pa.schema(_CHUNK_ARROW_TYPES)
            )


def _iter_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    for files, splits, lines in (batch.columns for batch in batches if len(batch)):
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        starts = [0, *np.flatnonzero(is_boundary) + 1]
        for start, end in zip(starts, [*starts[1:], len(lines)]):
            yield (files[start].as_py(), splits[start].as_py()), lines[start:end].cast(
                pa.string()
            )


def _assemble_records(
    line_batches: Iterable[pa.Array], in_quotes: bool
) -> Iterator[tuple[int, pa.Array]]:
    """Yield the chunks of one split. A line ends a record if the running quote count is even."""
    is_continuation = in_quotes
    pending_lines = pa.array([], pa.string())
    for batch in line_batches:
        quote_parity = (in_quotes + np.cumsum(pc.count_substring(batch, '"'))) % 2
        offsets = np.append(
            0, len(pending_lines) + np.flatnonzero(quote_parity == 0) + 1
        )
        lines = pa.concat_arrays([pending_lines, batch])
        in_quotes = quote_parity[-1]
        pending_lines = lines[offsets[-1] :]
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        ends_in_cr = pc.ends_with(records, "\r")
        records = pc.if_else(
            ends_in_cr, pc.utf8_slice_codeunits(records, 0, -1), records
        )
        if is_continuation and len(records):
            yield _CONTINUING, records[:1]
            is_continuation, records = False, records[1:]
        yield _WHOLE, records.filter(pc.not_equal(records, ""))
    if len(pending_lines):
        yield _CONTINUING if is_continuation else _OPENING, pa.array(
            ["\n".join(pending_lines.to_pylist())]
        )


def _merge_across_splits(chunks_df: DataFrame) -> DataFrame:
    """Reassemble records that span splits and attach the file's header to each chunk."""
    position = struct("split", "number")
    is_complete = col("kind") == _WHOLE
    file_window = Window.partitionBy("file").orderBy(position)
    sorted_fragments = sort_array(collect_list(struct("split", "number", "records")))[
        "records"
    ]
    merged_df = (
        chunks_df.filter(~is_complete)
        .withColumn(
            "opened", F.max(when(col("kind") == _OPENING, position)).over(file_window)
        )
        .groupBy("file", "opened")
        .agg(array(array_join(flatten(sorted_fragments), "\n")).alias("records"))
        .select("file", "opened.*", lit(_WHOLE).alias("kind"), "records")
    )
    complete_df = (
        chunks_df.filter(is_complete)
        .select(*merged_df.columns)
        .union(checkpoint(merged_df))
    )
    first_record = F.min(
        struct(position.alias("place"), col("records")[0].alias("header"))
    )
    headers_df = checkpoint(
        complete_df.groupBy("file")
        .agg(first_record.alias("first"))
        .select("file", "first.*")
    )
    joined_df = join_lookup(complete_df, headers_df, ["file"])
    return joined_df.withColumn("has_header", position == col("place")).drop("place")

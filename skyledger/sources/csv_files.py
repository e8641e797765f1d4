"""Unpack CSV deliveries from table rows into files."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, length, lit, right

from skyledger.warehouse.folders import FileSystem


def unpack_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content``, byte for byte, to a separate file in a new directory.

    A ``file:`` directory must be on a mount shared by all executors; otherwise the job fails.
    """
    file_system = FileSystem(files_df.sparkSession, output_dir)
    file_system.make_folder(file_system.root)
    if file_system.root.startswith("file:"):
        written_count = _write_to_mount(
            files_df, file_system.root.removeprefix("file:")
        )
        if file_system.count_files(file_system.root) < written_count:
            raise OSError(f"{output_dir} is not the same folder on all executors")
    else:
        _write_through_spark(files_df, file_system)


def _write_to_mount(files_df: DataFrame, output_dir: str) -> int:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Readers skip hidden files, so a failed task never exposes a partial write.
                temp_path = Path(output_dir, f".{uuid.uuid4().hex}")
                temp_path.write_bytes(row["content"].encode())
                temp_path.replace(Path(output_dir, f"{row['file_id']}.csv"))
            yield batch.select(["file_id"])

    return (
        files_df.select("file_id", "content")
        .mapInArrow(write_partition, "file_id bigint")
        .count()
    )


def _write_through_spark(files_df: DataFrame, file_system: FileSystem) -> None:
    """Write the files with Spark's text writer.

    The writer always appends a line separator, so each file's last character is stripped and
    used as the separator to preserve the content exactly.
    """
    last_char_col = right("content", lit(1))
    for (last_char,) in files_df.select(last_char_col).distinct().collect():
        group_df = files_df.filter(last_char_col == last_char)
        if last_char:
            writer = group_df.select(left("content", length("content") - 1)).write.mode(
                "append"
            )
            writer.option("maxRecordsPerFile", 1).text(
                file_system.root, "none", lineSep=last_char
            )
        else:
            for (file_id,) in group_df.select("file_id").toLocalIterator():
                file_system.write_text(f"{file_system.root}/{file_id}.csv", "")

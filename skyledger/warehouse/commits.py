"""All-or-nothing commits of staged writes, including concurrent writes to multiple tables."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from skyledger.warehouse.folders import FileSystem

Move = tuple[str, str]


class StagedWrite(NamedTuple):
    """A Spark job that writes to a hidden staging directory, and the renames that commit it."""

    spark: SparkSession
    stage: Callable[[], None]
    show: Callable[[], None]


_pending_writes: ContextVar[list[StagedWrite] | None] = ContextVar(
    "held_writes", default=None
)


def submit(write: StagedWrite) -> None:
    """Run a write immediately, or defer it to the end of the enclosing :func:`writing_together` block."""
    pending = _pending_writes.get()
    if pending is None:
        write.stage()
        write.show()
    else:
        pending.append(write)


@contextmanager
def writing_together() -> Iterator[None]:
    """Defer the block's table writes and run them as concurrent Spark jobs on exit.

    Writes are committed in submission order, and only if every job succeeds. Reads inside the block
    do not see the pending writes. A nested block becomes part of the outer one.
    """
    if _pending_writes.get() is not None:
        yield
        return
    writes: list[StagedWrite] = []
    token = _pending_writes.set(writes)
    try:
        yield
    finally:
        _pending_writes.reset(token)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(w.spark)(w.stage)) for w in writes
        ]
    for future in futures:
        future.result()
    for write in writes:
        write.show()


def move_all(files: FileSystem, root: str, moves: Sequence[Move], receipt: str) -> None:
    """Rename several paths under ``root`` so that the remaining renames can be recovered after a crash.

    A manifest of the renames is written first, then moved to ``receipt`` once all are applied.
    """
    manifest_path = f"_pending/{uuid.uuid4().hex}"
    manifest = [*moves, (f"{manifest_path}.json", receipt)]
    files.write_text(f"{root}/{manifest_path}", json.dumps(manifest))
    _apply_moves(files, root, [(manifest_path, f"{manifest_path}.json"), *manifest])


def finish_moves(files: FileSystem, root: str) -> None:
    """Complete any renames left pending by an interrupted :func:`move_all`."""
    for manifest_path in files.glob(f"{root}/_pending/*.json"):
        with _suppress_if_missing(files, manifest_path):
            _apply_moves(files, root, json.loads(files.read_text(manifest_path)))


def _apply_moves(files: FileSystem, root: str, moves: Sequence[Move]) -> None:
    for source, target in moves:
        with _suppress_if_missing(files, f"{root}/{source}"):
            files.move(f"{root}/{source}", f"{root}/{target}")


@contextmanager
def _suppress_if_missing(files: FileSystem, path: str) -> Iterator[None]:
    """Suppress file system errors if ``path`` no longer exists.

    Source paths are never reused, so a missing source has already been moved.
    """
    try:
        yield
    except (OSError, Py4JJavaError):
        if files.exists(path):
            raise

"""Format conversations as text segments with a loss mask, and audit the result."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    lag,
    lead,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.llm.chat_template import (
    ESCAPE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    TurnParser,
    unescape,
)
from skyledger.llm.tasks import ship_package, sanitise_text
from skyledger.operators.joins import join_lookup
from skyledger.operators.numbering import number_rows
from skyledger.warehouse import checkpoint

_TURN_ORDER = ("turn", "role", "text")
_LAST_BLOCK = 2**63 - 1
_ROWS_PER_BATCH = 1_024
# Maximum number of segments an audit buffers while checking whether a conversation is complete.
_MAX_BUFFERED_SEGMENTS = 1_024
_AUDIT_SCHEMA = """
    struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string,
        formatted_chars: bigint, n_violations: bigint>
"""


class _AuditRow(NamedTuple):
    """Either a segment to be audited or the ``audit`` result for a whole conversation."""

    conv_id: object
    segment_no: int | None = None
    text: str | None = None
    loss: bool | None = None
    is_last: bool | None = None
    is_violation: bool | None = None
    audit: dict | None = None


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    block_turns: int = 256,
    block_rows: int = 2**14,
) -> DataFrame:
    """Expand each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three segments.

    ``kind`` identifies a segment as the turn's ``opening``, escaped ``text`` or ``closing``. Each
    segment has ``conv_id``, ``segment_no`` (zero-based), ``role``, ``text``, ``loss``, ``is_last``
    and its turn's ``violation``. Concatenating segments in order gives the formatted conversation.

    ``violation`` is null, ``unknown_role``, ``out_of_order`` or ``unfinished``. Invalid turns are
    still formatted, and the state machine continues from their role; filter on the column for
    strict validation. A null text or role is treated as empty, null turn numbers sort last, and
    rows with a null ``conv_id`` form one conversation. Rows sharing a turn number, including
    duplicates, are separate turns ordered by role and text. Other columns are ignored, and empty
    input produces no segments.

    Turns are sorted in blocks of ``block_turns`` consecutive numbers and at most ``block_rows``
    rows, to support any conversation length and any number of ties. Neither setting affects the
    result.
    """
    role, text = col("role"), col("text")
    role_prefix, text_prefix, text_suffix = template.unknown_markers
    unknown_opening = concat(
        lit(role_prefix), _escape_markers(role, template), lit(text_prefix)
    )

    def get_role_setting(name: str, fallback: Column) -> Column:
        for role_name, spec in template.roles.items():
            fallback = when(role == role_name, getattr(spec, name)).otherwise(fallback)
        return fallback

    def build_segment(kind: str, content: Column, loss: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), content.alias("text"), loss.alias("loss")
        )

    no_loss = lit(False)
    segments = [
        build_segment("opening", get_role_setting("opening", unknown_opening), no_loss),
        build_segment(
            "text",
            _escape_markers(text, template),
            get_role_setting("loss_on_text", no_loss),
        ),
        build_segment(
            "closing",
            get_role_setting("closing", lit(text_suffix)),
            get_role_setting("loss_on_closing", no_loss),
        ),
    ]
    segment_no = col("position") * len(segments) + col("part")
    is_last = (col("is_last") & (col("part") == len(segments) - 1)).alias("is_last")
    return (
        _with_turn_order(
            _split_oversized_blocks(_assign_block_keys(turns, block_turns), block_rows)
        )
        .withColumn("violation", _violation(template))
        .select("*", posexplode(array(*segments)).alias("part", "segment"))
        .select(
            "conv_id",
            segment_no.alias("segment_no"),
            "role",
            "segment.*",
            is_last,
            "violation",
        )
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Reparse each formatted conversation and checksum the model's inputs and training targets.

    - ``n_turns``, ``turns_sha256``: the parsed turns, each hashed as role, newline, text, newline;
    - ``loss_chars``, ``loss_sha256``: the unescaped text included in the loss;
    - ``formatted_chars``: the length of the formatted text; all lengths are in code points;
    - ``n_violations``: the number of turns rejected by the template's state machine.

    A conversation that is complete and ordered within a task is audited map-side, so its text is
    not reshuffled. The rest are repartitioned by ID and streamed, because hashing is sequential.
    """

    def audit_if_complete(rows: Iterator[_AuditRow]) -> Iterable[_AuditRow]:
        buffer = list(islice(rows, _MAX_BUFFERED_SEGMENTS))
        if buffer[-1].is_last and [row.segment_no for row in buffer] == list(
            range(len(buffer))
        ):
            return chain([_audit_conversation(buffer, template)], rows)
        return chain(buffer, rows)

    def audit_remaining(rows: Iterator[_AuditRow]) -> Iterable[_AuditRow]:
        first = next(rows)
        return [
            (
                first
                if first.audit
                else _audit_conversation(chain([first], rows), template)
            )
        ]

    is_violation = (col("kind") == "opening") & col("violation").isNotNull()
    audit_rows = segments.withColumns(
        {"is_violation": is_violation, "audit": lit(None).cast(_AUDIT_SCHEMA)}
    )
    partially_audited = _map_conversations(
        audit_rows.select(*_AuditRow._fields), audit_if_complete
    )
    repartitioned = partially_audited.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment_no"
    )
    return _map_conversations(repartitioned, audit_remaining).select(
        "conv_id", "audit.*"
    )


def _assign_block_keys(turns: DataFrame, block_turns: int) -> DataFrame:
    """Assign each turn a block ``key``. Keys increase in turn order within a conversation."""
    turn = col("turn").cast("bigint")
    block = coalesce(call_function("div", turn, lit(block_turns)), lit(_LAST_BLOCK))
    # Wrapping the ID in a struct makes the join key null-safe.
    key = struct("conv_id", block.alias("block")).alias("key")
    return turns.select(
        key, turn, sanitise_text("role").alias("role"), sanitise_text().alias("text")
    )


def _split_oversized_blocks(turns: DataFrame, block_rows: int) -> DataFrame:
    """Split blocks that are oversized due to null or duplicate turn numbers, preserving order."""
    oversized_blocks = checkpoint(
        turns.groupBy("key").count().where(col("count") > block_rows)
    )
    if oversized_blocks.isEmpty():
        return turns
    skewed_turns, other_turns = (
        join_lookup(turns, oversized_blocks, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    numbered = number_rows(skewed_turns, ["key", *_TURN_ORDER], "number")
    part = call_function("div", col("number"), lit(block_rows))
    return (
        numbered.unionByName(other_turns, allowMissingColumns=True)
        .withColumn("key", col("key").withField("part", part))
        .drop("number")
    )


def _with_turn_order(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``state`` (the previous role) and ``is_last`` flag.

    The conversation-wide window only processes each block's size and last role.
    """
    last_role = F.max(struct("turn", "role"))["role"]
    block_stats = turns.groupBy("key").agg(
        count("*").alias("size"), last_role.alias("last_role")
    )
    conv_window = Window.partitionBy("key.conv_id").orderBy("key")
    block_context = block_stats.select(
        "key",
        "size",
        (F.sum("size").over(conv_window) - col("size")).alias("turns_before"),
        lag("last_role").over(conv_window).alias("entry_state"),
        lead("size").over(conv_window).isNull().alias("is_last_block"),
    )

    block_window = Window.partitionBy("key").orderBy(*_TURN_ORDER)
    row_number = F.row_number().over(block_window)
    return turns.join(block_context.hint("merge"), "key").select(
        "key.conv_id",
        "role",
        "text",
        (col("turns_before") + row_number - 1).alias("position"),
        coalesce(lag("role").over(block_window), "entry_state").alias("state"),
        (col("is_last_block") & (row_number == col("size"))).alias("is_last"),
    )


def _violation(template: ChatTemplate) -> Column:
    """Return any violation in the transition from ``state`` (initially null) to ``role``."""
    role, state = col("role"), col("state")
    is_allowed = when(state.isNull(), role.isin(*template.first))
    for name, spec in template.roles.items():
        is_allowed = is_allowed.when(state == name, role.isin(*spec.followed_by))
    final_roles = [name for name, spec in template.roles.items() if spec.may_end]
    return (
        when(~role.isin(*template.roles), "unknown_role")
        .when(~is_allowed.otherwise(True), "out_of_order")
        .when(col("is_last") & ~role.isin(*final_roles), "unfinished")
    )


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    def escape_regex(control: str) -> str:
        return "".join(f"\\x{{{ord(character):x}}}" for character in control)

    controls = [ESCAPE, *template.control_strings]
    pattern = "|".join(
        f"{escape_regex(control[0])}(?={escape_regex(control[1:])})"
        for control in controls
    )
    return regexp_replace(text, pattern, f"$0\\{ESCAPE}")


def _map_conversations(
    df: DataFrame, func: Callable[[Iterator[_AuditRow]], Iterable[_AuditRow]]
) -> DataFrame:
    """Stream each group of consecutive rows with the same ``conv_id`` through ``func``."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(df.schema.toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in map(_AuditRow, *batch.to_pydict().values())
        )
        results = (
            row
            for _, group in groupby(rows, attrgetter("conv_id"))
            for row in func(group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema)

    return df.mapInArrow(process_partition, df.schema.toNullable())


def _audit_conversation(
    segments: Iterable[_AuditRow], template: ChatTemplate
) -> _AuditRow:
    parser = TurnParser(template)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_violations"], 0
    )
    for segment in segments:
        counts["formatted_chars"] += len(segment.text)
        counts["n_violations"] += segment.is_violation
        for role, text in parser.feed(segment.text):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        if segment.loss:
            unescaped = unescape(segment.text)
            counts["loss_chars"] += len(unescaped)
            loss_hash.update(unescaped.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return _AuditRow(segment.conv_id, audit=counts | digests)

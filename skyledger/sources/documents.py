"""Strict parsing and validation of JSON response bodies against a declared schema.

Each body is parsed once, directly into typed columns. Only bodies that do not match the schema are
reparsed as variants, to distinguish real errors from anomalies in fields that are not loaded.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger.functions.sql_text import json_path
from skyledger.operators.columns import with_column_evaluated_once
from skyledger.schemas import INTEGER, NUMBER, TEXT, columns, build_nested_schema

OK = "ok"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Variant types accepted for each numeric column type.
_ACCEPTED_KINDS = {INTEGER: "^(VOID|BIGINT)", NUMBER: "^(VOID|BIGINT|DECIMAL|DOUBLE)"}
_OBJECT_TYPE = "map<string, variant>"
# Spark's parsers stop after the first JSON value. A sentinel appended to the body is only reached
# if the body is exactly one value. The sentinel is random so that a body cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex
_IS_SINGLE_JSON_VALUE = (
    f"try_variant_get(_tree, '$.items[1].end_of_body', 'string') <=> '{_END_SENTINEL}'"
)


@dataclass(frozen=True)
class Section:
    """A required object, or array of objects, in a response body.

    ``path`` locates the section by object keys and array indexes. It is loaded into the column
    ``name``. A body that is missing the section gets the verdict ``no_<name>``.
    """

    name: str
    path: tuple[str | int, ...]
    shape: StructType
    is_list: bool = False

    @property
    def data_type(self) -> DataType:
        return ArrayType(self.shape) if self.is_list else self.shape

    @property
    def variant_path(self) -> str:
        return json_path(("items", 0, *self.path))


def schema_from_dotted_paths(leaf_types: Mapping[str, DataType]) -> StructType:
    """Build a nested schema from a mapping of dotted paths to leaf types."""
    return build_nested_schema(
        {tuple(path.split(".")): dtype for path, dtype in leaf_types.items()}
    )


def check_bodies(responses: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Add a ``verdict`` and one typed column per section to rows with ``http_status`` and ``body``.

    The verdict is the first match among ``no_answer``, ``http_error``, ``malformed``,
    ``no_<section>`` and ``wrong_type``, otherwise ``ok``. Missing keys become null and are not errors.
    """
    status = col("http_status")
    wrapped_body = when(status == 200, _wrap_in_envelope())

    typed = with_column_evaluated_once(
        responses,
        "_typed",
        from_json(wrapped_body, _envelope_schema(sections), _STRICT_JSON_OPTIONS),
    ).withColumn("_fits", _matches_schema(sections))
    parsed = with_column_evaluated_once(
        typed, "_tree", when(~col("_fits"), try_parse_json(wrapped_body))
    )

    verdict = (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(col("_fits"), OK)
        .otherwise(_classify_parse_failure(sections))
    )
    section_columns = {
        section.name: when(col("_fits"), F.expr(_typed_value_sql(section))).otherwise(
            try_variant_get("_tree", section.variant_path, "variant").try_cast(
                section.data_type
            )
        )
        for section in sections
    }
    checked = with_column_evaluated_once(parsed, "verdict", verdict)
    return checked.withColumns(section_columns).drop("_typed", "_fits", "_tree")


def filter_usable(checked: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return checked.filter(col("verdict") == OK)


def with_variant_tree(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a variant column ``tree``, which is null unless it is exactly one JSON value."""
    parsed = with_column_evaluated_once(
        responses, "_tree", try_parse_json(_wrap_in_envelope())
    )
    tree = when(
        F.expr(_IS_SINGLE_JSON_VALUE), try_variant_get("_tree", "$.items[0]", "variant")
    )
    return parsed.withColumn("tree", tree).drop("_tree")


def _wrap_in_envelope() -> Column:
    return concat(
        lit('{"items":['), "body", lit(f',{{"end_of_body":"{_END_SENTINEL}"}}]}}')
    )


def _envelope_schema(sections: Sequence[Section]) -> StructType:
    fields = list(columns(end_of_body=TEXT))
    for section in sections:
        dtype = section.data_type
        for segment in reversed(section.path):
            dtype = (
                ArrayType(dtype)
                if isinstance(segment, int)
                else columns(**{segment: dtype})
            )
        fields += dtype.fields
    return columns(items=ArrayType(StructType(fields)), fault=TEXT)


def _typed_value_sql(section: Section) -> str:
    expr = "_typed"
    for segment in ("items", 0, *section.path):
        expr = (
            f"get({expr}, {segment})"
            if isinstance(segment, int)
            else f"{expr}.{segment}"
        )
    return expr


def _matches_schema(sections: Sequence[Section]) -> Column:
    """Return whether the typed parse found every section and reached the sentinel without errors."""
    predicates = [
        "_typed.fault IS NULL",
        f"get(_typed.items, 1).end_of_body = '{_END_SENTINEL}'",
    ]
    predicates += [
        _has_objects_sql(_typed_value_sql(section), section.is_list)
        for section in sections
    ]
    return F.expr(f"coalesce({' AND '.join(predicates)}, false)")


def _has_objects_sql(expr: str, is_list: bool) -> str:
    if is_list:
        return f"coalesce(forall({expr}, item -> item IS NOT NULL), false)"
    return f"({expr} IS NOT NULL)"


def _classify_parse_failure(sections: Sequence[Section]) -> Column:
    """Derive the verdict from the variant for a body that failed the typed parse."""
    missing_cases, type_mismatches = [], []
    for section in sections:
        sql_type = f"array<{_OBJECT_TYPE}>" if section.is_list else _OBJECT_TYPE
        expr = f"try_variant_get(_tree, '{section.variant_path}', '{sql_type}')"
        objects = expr if section.is_list else f"array({expr})"
        missing_cases.append(
            f"WHEN NOT {_has_objects_sql(expr, section.is_list)} THEN 'no_{section.name}'"
        )
        type_mismatches.append(
            f"exists({objects}, item -> {_has_mistyped_number_sql('item', section.shape)})"
        )
    return F.expr(f"""
        CASE
            WHEN try_variant_get(_tree, '$.items[0]', '{_OBJECT_TYPE}') IS NULL
                OR NOT {_IS_SINGLE_JSON_VALUE} THEN 'malformed'
            {" ".join(missing_cases)}
            WHEN {" OR ".join(type_mismatches)} THEN 'wrong_type'
            ELSE '{OK}'
        END
    """)


def _has_mistyped_number_sql(expr: str, schema: StructType) -> str:
    predicates = ["false"]
    for dtype, accepted_pattern in _ACCEPTED_KINDS.items():
        if keys := ", ".join(
            f"'{field.name}'" for field in schema if field.dataType == dtype
        ):
            actual_type = f"schema_of_variant({expr}[key])"
            predicates.append(
                f"exists(array({keys}), key -> {actual_type} NOT RLIKE '{accepted_pattern}')"
            )
    for field in schema:
        if isinstance(field.dataType, StructType):
            nested_expr = f"try_cast({expr}['{field.name}'] AS {_OBJECT_TYPE})"
            predicates.append(_has_mistyped_number_sql(nested_expr, field.dataType))
    return " OR ".join(predicates)

"""Helpers for Spark variant schema strings, such as ``OBJECT<a: ARRAY<STRING>, b: VOID>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    when,
)

from skyledger.functions.sql_text import collection_literal, quoted

# A mixed-type array has the element type VARIANT, which can only be stored as a string.
_KIND_OF_TYPE = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "VARIANT": "string",
}
# Capture groups: quoted key, unquoted key, type name. Array elements have no key.
_TYPE_TOKEN_PATTERN = r"(?:(?:`((?:[^`]++|``)*+)`|(\w++)): )?([A-Z]++)<?|>"


def infer_element_types(items: Column, may_hold_null: Column) -> Column:
    """Infer schemas that together cover every leaf in a variant array's elements.

    A single merged schema is enough unless merging hides a null or a type conflict.
    """

    def infer_schema(value: Column) -> Column:
        return regexp_replace(schema_of_variant(value), r"DECIMAL\(\d+,\d+\)", "BIGINT")

    def get_element_types(array_type: Column) -> Column:
        element_type = substring(
            array_type, len("ARRAY<") + 1, length(array_type) - len("ARRAY<>")
        )
        distinct_types = array_distinct(
            transform(items.try_cast("array<variant>"), infer_schema)
        )
        return when(~array_type.contains("VARIANT"), array(element_type)).otherwise(
            distinct_types
        )

    return transform(
        array(when(~may_hold_null, infer_schema(items))), get_element_types
    )[0]


def leaf_type_substrings(key: str, kind: str, is_array: bool) -> list[str]:
    """Return substrings, at least one of which occurs in any schema with this type at ``key``."""
    type_names = (
        ["ARRAY"]
        if is_array
        else [name for name, type_kind in _KIND_OF_TYPE.items() if type_kind == kind]
    )
    return [
        f"{field}: {name}"
        for field in (key, quoted(key))
        if field
        for name in type_names
    ]


def type_leaves(object_type: Column) -> Column:
    """Parse a schema string into the ``path`` and ``kind`` of each leaf.

    A path lists the keys from the root, with null for each array level.
    """
    kind_map = collection_literal(_KIND_OF_TYPE, "map<string, string>")

    def consume_token(state: Column, token: Column) -> Column:
        quoted_key, unquoted_key, type_name = (
            regexp_extract(token, _TYPE_TOKEN_PATTERN, group) for group in (1, 2, 3)
        )
        key = concat(replace(quoted_key, lit("``"), lit("`")), unquoted_key)
        parent_path = state["path"]
        leaves = state["leaves"]
        node_path = array_append(parent_path, when(token.contains(": "), key))
        leaf = struct(
            F.slice(node_path, 2, size(node_path)).alias("path"),
            kind_map[type_name].alias("kind"),
        )
        is_opening = token.endswith("<")
        is_closing = token == ">"
        next_path = when(is_opening, node_path).when(
            is_closing, F.slice(parent_path, 1, size(parent_path) - 1)
        )
        return struct(
            next_path.otherwise(parent_path).alias("path"),
            when(is_opening | is_closing, leaves)
            .otherwise(array_append(leaves, leaf))
            .alias("leaves"),
        )

    initial_state = collection_literal(
        {"path": [], "leaves": []},
        "struct<path: array<string>, leaves: array<struct<path: array<string>, kind: string>>>",
    )
    tokens = regexp_extract_all(object_type, lit(_TYPE_TOKEN_PATTERN), 0)
    leaves = aggregate(tokens, initial_state, consume_token)["leaves"]
    return F.filter(leaves, lambda leaf: size(leaf["path"]) > 0)

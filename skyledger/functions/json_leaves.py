"""Extract the leaves of JSON documents whose keys and depth are not known in advance.

Spark explodes each document's variant one level at a time. A query plan covers a fixed depth and
Spark's parser has its own nesting limit, so the rare deeper documents fall back to a Python parser.
"""

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, inline, pandas_udf, schema_of_variant

from skyledger.functions.sql_text import collection_literal
from skyledger.operators.columns import with_column_evaluated_once

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_BRACKET = re.compile(_STRING + r"|[\[\]{}]")
_KIND_OF_TYPE = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
# JSON types keyed by variant type prefix. Any object or array left after exploding is empty.
_KIND_OF_VARIANT = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    **dict.fromkeys(["BI", "DE", "DO"], "number"),
}
_CHILD_ENTRIES_SQL = """
    coalesce(
        map_entries(try_cast(tree AS map<string, variant>)),
        CAST(arrays_zip(array(), try_cast(tree AS array<variant>))
            AS array<struct<key: string, value: variant>>))
"""


def extract_json_leaves(
    documents: DataFrame, keep_cols: Sequence[str], max_depth: int
) -> DataFrame:
    """Return one row per JSON leaf, with ``keep_cols``, ``path`` and ``kind``.

    ``documents`` holds the JSON both as the string ``text`` and as the variant ``tree``. Malformed
    documents produce no rows. ``path`` lists the keys from the root, with null for each array
    level. ``kind`` is string, number, boolean or null. ``max_depth`` should cover typical
    documents; it only affects performance.
    """
    is_shallow = col("text").rlike(_max_depth_pattern(max_depth))
    leaves = _extract_variant_leaves(documents.where(is_shallow), keep_cols, max_depth)
    deep_docs = documents.where(~is_shallow)
    return (
        leaves
        if deep_docs.isEmpty()
        else leaves.union(_extract_text_leaves(deep_docs, keep_cols))
    )


def _max_depth_pattern(max_depth: int) -> str:
    flat_token = r'[^"\[\]{}]++|' + _STRING + '|"'
    pattern = f"(?:{flat_token})*+"
    for _ in range(max_depth):
        pattern = rf"(?:{flat_token}|[\[{{]{pattern}(?:[\]}}]|\z))*+"
    return rf"\A{pattern}\z"


def _extract_variant_leaves(
    documents: DataFrame, keep_cols: Sequence[str], max_depth: int
) -> DataFrame:
    nodes = documents.selectExpr(
        *keep_cols, "tree", "CAST(array() AS array<string>) AS path"
    )
    for _ in range(max_depth):
        nodes = nodes.selectExpr("*", f"inline_outer({_CHILD_ENTRIES_SQL})").selectExpr(
            *keep_cols,
            "coalesce(value, tree) AS tree",
            "if(value IS NULL, path, concat(path, array(key))) AS path",
        )
    kind_map = collection_literal(_KIND_OF_VARIANT, "map<string, string>")
    typed_nodes = with_column_evaluated_once(
        nodes, "kind", kind_map[schema_of_variant("tree").substr(1, 2)]
    )
    return typed_nodes.where(col("kind").isNotNull()).select(*keep_cols, "path", "kind")


def _extract_text_leaves(documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    @pandas_udf("string")
    def extract_leaves(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: json.dumps(list(_leaves(_parse_json_iteratively(text))))
        )

    leaves = from_json(
        extract_leaves("text"), "array<struct<path: array<string>, kind: string>>"
    )
    return documents.select(*keep_cols, inline(leaves))


def _parse_json_iteratively(text: str) -> object:
    """Parse JSON without recursion, innermost container first. Return an empty dict on failure.

    Each decoded container is replaced in its parent's text by the placeholder ``NaN``, which
    cannot occur as a value in valid JSON.
    """

    def decode(fragments: list[str], children: list) -> object:
        children.reverse()
        return json.loads(
            "".join(fragments), parse_int=float, parse_constant=lambda _: children.pop()
        )

    stack, offset = [([], [])], 0
    try:
        for token in _STRING_OR_BRACKET.finditer(text):
            if token[0] in "[{":
                stack[-1][0].extend([text[offset : token.start()], " NaN "])
                stack.append(([], []))
                offset = token.start()
            elif token[0] in "]}":
                fragments, children = stack.pop()
                container = decode([*fragments, text[offset : token.end()]], children)
                stack[-1][1].append(container)
                offset = token.end()
        [(fragments, children)] = stack
        return decode([*fragments, text[offset:]], children)
    except (ValueError, IndexError):
        return {}


def _leaves(document: object) -> Iterator[dict]:
    stack = [((), document)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [((*path, key), child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [((*path, None), child) for child in value]
        else:
            yield {"path": path, "kind": _KIND_OF_TYPE[type(value)]}

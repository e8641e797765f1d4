"""Flatten arrays of JSON records into columns, inferring the schema from the data.

Spark reports the schema of each record's variant. A feed has few distinct record schemas, so leaf
fields are extracted from those schemas.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    col,
    concat_ws,
    contains,
    exists,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from skyledger.functions.sql_text import collection_literal, quoted, sql_list
from skyledger.functions.variant_types import (
    infer_element_types,
    leaf_type_substrings,
    type_leaves,
)
from skyledger.operators.columns import (
    disambiguate_column_names,
    with_column_evaluated_once,
)
from skyledger.schemas import BOOLEAN, INTEGER, NUMBER, TEXT, columns

_TYPICAL_DEPTH = 3
_OBJECT_TYPE = "map<string, variant>"
_SPARK_TYPE_BY_KIND = {"string": TEXT, "number": NUMBER, "boolean": BOOLEAN}
# Column metadata key for the original leaf name, set when it differs from the column name.
_LEAF_METADATA_KEY = "leaf"


class ValueType(NamedTuple):
    """A value's JSON type and array nesting depth."""

    kind: str
    lists: int


class LeafField(NamedTuple):
    """A leaf field's key path within a record and its observed value types."""

    path: tuple[str, ...]
    forms: set[ValueType]


def extract_records(documents_df: DataFrame, text: Column, path: str) -> DataFrame:
    """Add the array at a JSON path as variant ``records``, and its distinct schemas as ``shapes``."""
    records = try_variant_get(try_parse_json(text), path, "variant")
    record_schemas = infer_element_types(
        col("records"), may_hold_null=text.contains("null")
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(documents_df, "records", records),
        "shapes",
        record_schemas,
    )


class RecordLayout:
    """The leaf fields inferred from all records in a DataFrame of documents.

    The input should be cached or checkpointed. A leaf's name is its key path joined with
    ``separator``. Arrays are treated as leaves and are not exploded. Fields of the ``parent``
    struct column override leaves with the same name. A name collision between two leaves raises
    ``ValueError``.
    """

    def __init__(self, extracted_df: DataFrame, parent: str, separator: str = "_"):
        self._parent = parent
        self._inherited = extracted_df.schema[parent].dataType
        self._separator = separator
        self._leaves: dict[str, LeafField] = {}
        schemas_df = extracted_df.select(explode("shapes").alias("shape")).distinct()
        leaves_df = schemas_df.select(inline(self._sightings(col("shape")))).distinct()
        for row in sorted(leaves_df.collect()):
            if row.name not in self._inherited.names:
                leaf = self._leaves.setdefault(
                    row.name, LeafField(tuple(row.path), set())
                )
                if leaf.path != tuple(row.path):
                    raise ValueError(
                        f"keys {leaf.path} and {row.path} both need column {row.name}"
                    )
                leaf.forms.add(ValueType(row.kind, row.lists))
        paths = [leaf.path for leaf in self._leaves.values()]
        self._objects = {
            path[:depth] for path in paths for depth in range(1, len(path))
        }

    def columns(self, known_schema: StructType) -> StructType:
        """Return a schema with one column per leaf, followed by the parent's fields.

        A column in ``known_schema`` keeps its type if it is compatible with the values. Other
        numbers are inferred as doubles, since ``12`` may later be followed by ``12.5``. A name that
        differs from an earlier one only by case gets underscores, as Spark is case-insensitive.
        """
        names = [
            *(name for name in known_schema.names if name in self._leaves),
            *self._leaves,
        ]
        names = list(dict.fromkeys(names))
        fields = []
        for name, column_name in zip(
            names, disambiguate_column_names(names, taken=self._inherited.names)
        ):
            known_type = (
                known_schema[name].dataType if name in known_schema.names else None
            )
            data_type = _infer_column_type(self._leaves[name].forms, known_type)
            metadata = {_LEAF_METADATA_KEY: name} if column_name != name else {}
            fields.append(StructField(column_name, data_type, metadata=metadata))
        return StructType([*fields, *self._inherited])

    def with_objections(self, extracted_df: DataFrame, schema: StructType) -> DataFrame:
        """Validate each document against ``schema``.

        Adds an ``objection`` column holding ``new_column``, ``unfit_value``, or null if valid.
        """
        column_types = {_leaf_name(field): field.dataType for field in schema}
        violations, substrings = {}, set()
        for name, leaf in self._leaves.items():
            for value_type in leaf.forms:
                if name not in column_types or not _is_compatible(
                    column_types[name], value_type
                ):
                    violation = "unfit_value" if name in column_types else "new_column"
                    violations[f"{name}/{value_type.kind}/{value_type.lists}"] = (
                        violation
                    )
                    substrings.update(
                        leaf_type_substrings(
                            leaf.path[-1], value_type.kind, value_type.lists > 0
                        )
                    )
        if not violations:
            return extracted_df.withColumn("objection", lit(None).cast("string"))
        violation_map = collection_literal(violations, "map<string, string>")

        def get_violation(leaf: Column) -> Column:
            return violation_map[
                concat_ws("/", leaf["name"], leaf["kind"], leaf["lists"])
            ]

        def may_have_violation(record_schema: Column) -> Column:
            substring_array = collection_literal(sorted(substrings), "array<string>")
            return exists(
                substring_array, lambda substring: contains(record_schema, substring)
            )

        # Prefilter schemas by substring, which is far cheaper than parsing their leaf fields.
        leaves = F.flatten(
            transform(F.filter("shapes", may_have_violation), self._sightings)
        )
        return with_column_evaluated_once(
            extracted_df, "objection", array_min(transform(leaves, get_violation))
        )

    def flatten(
        self, extracted_df: DataFrame, schema: StructType, declared: str
    ) -> DataFrame:
        """Return one row per record, conforming to ``schema``.

        The ``declared`` column holds the same records as structs of the previously known leaves.
        Casting variants is slow, so only the remaining leaves are read from the variant.
        """
        declared_types = _leaf_types(extracted_df.schema[declared].dataType.elementType)
        key_indexes: dict[str, int] = {}
        select_exprs = []
        for field in schema:
            if leaf := self._leaves.get(_leaf_name(field)):
                (key, *nested_keys), data_type = leaf.path, field.dataType
                all_compatible = all(
                    _is_compatible(data_type, value_type) for value_type in leaf.forms
                )
                all_compatible &= leaf.path not in self._objects
                if all_compatible and declared_types.get(leaf.path) == data_type:
                    value_sql = ".".join(map(quoted, ["declared", *leaf.path]))
                else:
                    variant = _variant_path_sql(
                        f"other._{key_indexes.setdefault(key, len(key_indexes))}",
                        nested_keys,
                    )
                    value_sql = _cast_sql(
                        (
                            variant
                            if all_compatible
                            else _null_if_incompatible_sql(variant, data_type)
                        ),
                        data_type,
                    )
                select_exprs.append(f"{value_sql} AS {quoted(field.name)}")

        # Spark resolves fields case-insensitively, so a second cast renames them by position.
        named_type, positional_type = (
            ArrayType(columns(**dict.fromkeys(names, VariantType())))
            for names in (key_indexes, (f"_{index}" for index in key_indexes.values()))
        )
        variant_records = (
            col("records").try_cast(named_type).cast(positional_type).alias("other")
        )
        records = inline(arrays_zip(col(declared).alias("declared"), variant_records))
        flattened_df = extracted_df.select(self._parent, records).selectExpr(
            *select_exprs, f"{self._parent}.*"
        )
        return flattened_df.to(schema)

    def _sightings(self, record_schema: Column) -> Column:
        """Return the column ``name``, key ``path`` and value type of each leaf in a schema."""

        def describe_leaf(leaf: Column) -> Column:
            is_array = array_append(transform(leaf["path"], isnull), True)
            depth = array_position(is_array, True).cast("int") - 1
            keys = F.slice(leaf["path"], 1, depth)
            return struct(
                array_join(keys, self._separator).alias("name"),
                keys.alias("path"),
                leaf["kind"].alias("kind"),
                (size(leaf["path"]) - depth).alias("lists"),
            )

        return transform(type_leaves(record_schema), describe_leaf)


def _leaf_types(data_type: DataType) -> dict[tuple[str, ...], DataType]:
    if not isinstance(data_type, StructType):
        return {(): data_type}
    return {
        (field.name, *path): leaf_type
        for field in data_type
        for path, leaf_type in _leaf_types(field.dataType).items()
    }


def _leaf_name(field: StructField) -> str:
    return field.metadata.get(_LEAF_METADATA_KEY, field.name)


def _infer_column_type(
    value_types: set[ValueType], known_type: DataType | None
) -> DataType:
    """Infer a column's type, preferring ``known_type`` if it is compatible.

    Otherwise the type is an array if any value is one, and mixed types fall back to string.
    """
    candidate_types = {
        value_type for value_type in value_types if value_type.lists
    } or value_types
    if known_type is not None and all(
        _is_compatible(known_type, value_type) for value_type in candidate_types
    ):
        return known_type
    kinds = {
        value_type.kind if value_type.lists <= 1 else "string"
        for value_type in candidate_types
    } - {"null"}
    element_type = _SPARK_TYPE_BY_KIND[kinds.pop()] if len(kinds) == 1 else TEXT
    return (
        ArrayType(element_type)
        if any(value_type.lists for value_type in candidate_types)
        else element_type
    )


def _is_compatible(data_type: DataType, value_type: ValueType) -> bool:
    """Return whether ``data_type`` can store ``value_type``. Strings store any value as JSON."""
    if data_type == TEXT or value_type == ValueType("null", 0):
        return True
    if isinstance(data_type, ArrayType):
        return value_type.lists > 0 and _is_compatible(
            data_type.elementType, ValueType(value_type.kind, value_type.lists - 1)
        )
    return value_type.lists == 0 and _SPARK_TYPE_BY_KIND[value_type.kind] == (
        NUMBER if data_type == INTEGER else data_type
    )


def _variant_path_sql(variant: str, keys: list[str]) -> str:
    """Build SQL that extracts the value at a key path from a variant."""
    if len(keys) > _TYPICAL_DEPTH:
        lookup_sql = f"(node, key) -> try_cast(node AS {_OBJECT_TYPE})[key]"
        return f"aggregate(array({sql_list(keys)}), {variant}, {lookup_sql})"
    for key in map(quoted, keys):
        variant = f"try_cast({variant} AS struct<{key}: variant>).{key}"
    return variant


def _null_if_incompatible_sql(variant: str, data_type: DataType) -> str:
    """Build SQL that nulls incompatible values, since a cast would coerce strings to numbers."""
    if data_type == ArrayType(TEXT):
        return variant
    if isinstance(data_type, ArrayType):
        item_sql = _null_if_incompatible_sql("item", data_type.elementType)
        return f"transform(try_cast({variant} AS array<variant>), item -> {item_sql})"
    predicates = {TEXT: "NOT LIKE 'OBJECT%'", BOOLEAN: "= 'BOOLEAN'"}
    predicate = predicates.get(data_type, "NOT IN ('STRING', 'BOOLEAN')")
    return f"if(schema_of_variant({variant}) {predicate}, {variant}, NULL)"


def _cast_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that casts to ``data_type``. Integer casts null fractions instead of truncating."""
    cast = f"try_cast({value_sql} AS {data_type.simpleString()})"
    return (
        f"if(try_cast({value_sql} AS double) % 1 = 0, {cast}, NULL)"
        if data_type == INTEGER
        else cast
    )

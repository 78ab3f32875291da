"""Strict JSON parsing against a declared schema.

In a schema, array elements and non-nullable fields are required, and a field's ``range`` metadata bounds
its value. There are two parsers. :func:`strict_parse_steps` uses ``from_json``, which is fast but can only
accept or reject a whole document. :func:`variant_parse_steps` preserves each value's JSON type in a variant,
so that array elements can be validated individually; it is several times slower.

String values are never extracted from a variant, only their type: Spark decodes them with the JVM's default
charset, which corrupts them on executors whose locale is not UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_INT_RANGE = (-(2**31), 2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Regexes for the first character of a JSON string or null, and for a complete array of strings.
_STRING_START_PATTERN = r'["n]'
_STRING_ARRAY_PATTERN = r'\[(?:[\s,]++|"(?:[^"\\]++|\\.)*+")*+\]'


def with_columns_evaluated_once(
    df: DataFrame, steps: Mapping[str, Column]
) -> DataFrame:
    """Add the columns in ``steps`` in order, evaluating each once per row.

    Predicate pushdown would copy a plain ``withColumn`` expression into later filters; exploding a
    single-element array prevents that.
    """
    # Duplicate keys are valid JSON and the last value is used; by default Spark rejects them in a variant.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for name, value in steps.items():
        df = df.withColumn(name, F.explode(F.array(value)))
    return df


def strict_parse_steps(text: Column, schema: StructType) -> dict[str, Column]:
    """Return column steps ending in ``flawless``: the parsed struct if known to fully match the schema, else null."""
    # from_json coerces any value to a string, so reject up front any document that may have a non-string
    # value in a string field, or a key written with Unicode-escaped letters.
    mismatch_pattern = "|".join(
        rf'{key}"\s*+:\s*+(?!{pattern})'
        for key, pattern in sorted(set(_iter_string_field_patterns(schema)))
    )
    may_be_coerced = text.rlike(f'"(?:{mismatch_pattern})')
    may_be_coerced |= text.contains("\\u00") & text.rlike(r"\\u00[4-7]")

    wrapper_ddl = f"values array<{_to_ddl_type(StructType([*schema, StructField('seal', LongType())]))}>, flaw string"
    parsed = F.from_json(
        F.concat(F.lit('{"values":'), _wrap_with_hash(text), F.lit("}")),
        wrapper_ddl,
        _STRICT_JSON_OPTIONS,
    )
    value, checksum = (F.get("typed.values", index) for index in (0, 1))
    is_valid = (
        F.col("typed.flaw").isNull()
        & (checksum["seal"] == F.xxhash64(text))
        & _is_complete(value, _make_element_field(schema))
    )
    return {
        "typed": F.when(~may_be_coerced, parsed),
        "flawless": F.when(is_valid, value),
    }


def variant_parse_steps(text: Column) -> dict[str, Column]:
    """Return column steps ending in ``document``: the parsed variant, or null unless the text is exactly one JSON value."""
    is_single_value = F.try_variant_get("untyped", "$[1].seal", "bigint") == F.xxhash64(
        text
    )
    document = F.when(is_single_value, F.variant_get("untyped", "$[0]", "variant"))
    return {"untyped": F.try_parse_json(_wrap_with_hash(text)), "document": document}


def with_document(df: DataFrame, text: Column) -> DataFrame:
    """Add the ``document`` column from :func:`variant_parse_steps`."""
    return with_columns_evaluated_once(df, variant_parse_steps(text)).drop("untyped")


def _wrap_with_hash(text: Column) -> Column:
    """Wrap the text and its hash in a JSON array to detect trailing content.

    Spark's parsers stop after the first value. The hash is parsed as the second element only if the text is
    a single value with nothing after it.
    """
    return F.concat(
        F.lit("["),
        text,
        F.lit(',{"seal":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )


def get_variant_field(document: Column, key: str) -> Column:
    """Return the variant at ``key``: SQL null if the key is missing, a variant null for JSON ``null``."""
    return F.variant_get(document, f"$.{key}", "variant")


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", "struct<probe: variant>").isNotNull()


def equals_number(value: Column, number: int) -> Column:
    """Check whether a variant equals ``number``; numeric strings do not match."""
    is_equal = (F.schema_of_variant(value) != "STRING") & (
        F.try_variant_get(value, "$", "double") == number
    )
    return F.coalesce(is_equal, F.lit(False))


def entries(document: Column, text: Column, key: str) -> Column:
    """Return the array at ``key`` as structs of a variant ``value`` and its ``json``; null if there is no array."""

    def build_entry(value: Column, raw: Column) -> Column:
        # from_json returns string elements unquoted, and JSON null as SQL null.
        quoted = F.regexp_extract(F.to_json(F.array(raw)), r"(?s)\[(.*)\]", 1)
        json = F.when(
            F.schema_of_variant(value).isin("STRING", "VOID"), quoted
        ).otherwise(raw)
        return F.struct(value.alias("value"), json.alias("json"))

    return F.zip_with(
        F.try_variant_get(document, f"$.{key}", "array<variant>"),
        _get_raw_elements(text, key),
        build_entry,
    )


def variant_to_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Convert a variant to an integer; null if it has another type or overflows ``sql_type``."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", sql_type)
    )


def extract_scalar_fields(
    document: Column, text: Column, schema: StructType
) -> list[Column]:
    """Extract integer and string fields from an object's variant and raw JSON; missing or mistyped fields are null."""
    string_fields = F.from_json(
        text, _to_ddl_type(schema, leaf="string"), _STRICT_JSON_OPTIONS
    )

    def extract_field(field: StructField) -> Column:
        value = get_variant_field(document, field.name)
        if isinstance(field.dataType, StringType):
            return F.when(
                F.schema_of_variant(value) == "STRING", string_fields[field.name]
            )
        return variant_to_integer(value, field.dataType.simpleString())

    return [extract_field(field).alias(field.name) for field in schema]


def get_element_errors(array: Column, element_schema: StructType) -> Column:
    """Return each JSON array element's validation error (null if valid); null if the input is not an array."""
    elements = F.try_variant_get(
        array, "$", _to_ddl_type(ArrayType(element_schema), leaf="variant")
    )
    return F.transform(
        elements,
        lambda value: _get_validation_error(
            value, _make_element_field(element_schema), "element"
        ),
    )


def parse_valid_elements(
    text: Column, key: str, element_schema: StructType, errors: Column
) -> Column:
    """Parse the elements of the array at ``key``, returning null for those with an error in ``errors``."""

    def parse_element(error: Column, raw: Column) -> Column:
        return F.when(error.isNull(), F.from_json(raw, _to_ddl_type(element_schema)))

    return F.zip_with(errors, _get_raw_elements(text, key), parse_element)


def _get_raw_elements(text: Column, key: str) -> Column:
    return F.from_json(text, f"`{key}` array<string>")[key]


def _to_ddl_type(data_type: DataType, leaf: str | None = None) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{field.name}`: {_to_ddl_type(field.dataType, leaf)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl_type(data_type.elementType, leaf)}>"
    return leaf or data_type.simpleString()


def _make_element_field(data_type: DataType) -> StructField:
    return StructField("entry", data_type, nullable=False)


def _iter_string_field_patterns(
    data_type: DataType, key: str = "", pattern: str = _STRING_START_PATTERN
) -> Iterator[tuple[str, str]]:
    """Yield the key and value regex of every string or string-array field, including nested ones."""
    if isinstance(data_type, StringType):
        yield key, pattern
    elif isinstance(data_type, ArrayType):
        yield from _iter_string_field_patterns(
            data_type.elementType, key, _STRING_ARRAY_PATTERN
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_field_patterns(field.dataType, field.name)


def _is_complete(value: Column, field: StructField) -> Column:
    """Check that a parsed, required value and all its required children are non-null and within range."""
    data_type = field.dataType
    if isinstance(data_type, StructType):
        child_checks = (
            _is_complete(value[child.name], child)
            for child in data_type
            if not child.nullable
        )
        return reduce(and_, child_checks, value.isNotNull())
    if isinstance(data_type, ArrayType):
        return F.forall(
            value,
            lambda item: _is_complete(item, _make_element_field(data_type.elementType)),
        )
    return (
        value.between(*field.metadata["range"])
        if "range" in field.metadata
        else value.isNotNull()
    )


def _get_validation_error(value: Column, field: StructField, path: str) -> Column:
    data_type = field.dataType
    if isinstance(data_type, StructType):
        field_errors = [
            _get_validation_error(value[child.name], child, f"{path}.{child.name}")
            for child in data_type
        ]
        return F.when(value.isNull(), f"{path} is not an object").otherwise(
            F.coalesce(*field_errors)
        )
    if isinstance(data_type, ArrayType):
        element_field = _make_element_field(data_type.elementType)
        element_error = F.array_min(
            F.transform(
                value,
                lambda item: _get_validation_error(item, element_field, f"{path}[]"),
            )
        )
        return F.when(value.isNull(), f"{path} is not a list").otherwise(element_error)

    bounds = field.metadata.get(
        "range", _INT_RANGE if isinstance(data_type, IntegerType) else None
    )
    range_error = (
        F.when(~value.cast("bigint").between(*bounds), f"{path} is out of range")
        if bounds
        else None
    )
    actual_type = F.schema_of_variant(value)
    return (
        F.when(
            actual_type
            == ("STRING" if isinstance(data_type, StringType) else "BIGINT"),
            range_error,
        )
        .when(
            actual_type != "VOID", f"{path} is not of type {data_type.simpleString()}"
        )
        .otherwise(None if field.nullable else f"{path} is null or missing")
    )

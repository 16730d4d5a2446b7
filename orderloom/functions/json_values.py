"""Parse marketplace JSON, which may be truncated or mismatch its declared schema.

Strings, numbers and booleans are all extracted as strings. A value is null if its path is missing
or holds null, an object or an array. All values are null if the document is malformed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'misfit', 'timeZone', 'UTC')"
)
_GENERIC_OBJECT_TYPE = MapType(StringType(), StringType())
_ISO_DATE_PREFIX_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PARSED_DOC_SQL = "get(parsed.doc, 1)"


def json_object(*paths: str) -> StructType:
    """Build a struct schema with string fields at the dotted ``paths``."""
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        if not (key.isascii() and key.isidentifier()):
            raise ValueError(f"Not a plain JSON key: {key!r}")
        subpaths_by_key.setdefault(key, []).extend([subpath] if subpath else [])
    schema = StructType()
    for key, subpaths in subpaths_by_key.items():
        schema.add(key, json_object(*subpaths) if subpaths else StringType())
    return schema


def json_array(*paths: str) -> ArrayType:
    """Build an array-of-structs schema with string fields at the dotted ``paths``."""
    return ArrayType(json_object(*paths))


def parse_json_column(column: str, schema: StructType | ArrayType) -> Column:
    """Parse the JSON in ``column`` using a schema whose leaf fields are strings.

    ``from_json`` is several times faster than variant parsing, but it nulls a whole array if one
    element mismatches and coerces objects to strings. It is therefore the fast path for documents
    that match the schema, and only the rest fall back to per-field variant extraction.
    """
    matches_schema = f"{_build_parse_check_sql(schema)} AND ({_build_container_check_sql(_PARSED_DOC_SQL, schema)}) IS NOT TRUE"
    fallback_sql = _build_let_sql(
        "root",
        _build_variant_sql(column),
        _build_variant_extract_sql("root", "$", schema),
    )
    return _eval_with_parsed_json(
        column, schema, f"IF({matches_schema}, {_PARSED_DOC_SQL}, {fallback_sql})"
    )


def parse_json_record(column: str, schema: StructType) -> Column:
    """Parse one JSON object using a typed schema; return null unless the entire input conforms.

    String fields must be JSON strings, and timestamps must be strings starting with an ISO date.
    Unknown keys are ignored, but an object with only unknown keys is rejected as another record type.

    Type validation needs a second parse, which is skipped when a regex match guarantees the types.
    """
    has_known_key = " OR ".join(
        f"try_variant_get(root, '$.{name}') IS NOT NULL" for name in schema.names
    )
    is_record = f"{_build_type_check_sql('root', '$', schema)} AND ({has_known_key} OR to_json(root) = '{{}}')"
    is_valid = f"{_build_parse_check_sql(schema)} AND {_build_let_sql('root', _build_variant_sql(column), is_record)}"
    validated_record = _eval_with_parsed_json(
        column, schema, f"IF({is_valid}, {_PARSED_DOC_SQL}, NULL)"
    )
    is_flat = all(
        isinstance(field.dataType, (StringType, TimestampType)) for field in schema
    )
    if not is_flat or "misfit" in map(str.lower, schema.names):
        return validated_record
    return coalesce(_parse_simple_record(column, schema), validated_record)


def object_keys(column: str) -> Column:
    """Return the distinct top-level keys of a JSON object, or null for any other input."""
    keys_sql = f"IF({_build_parse_check_sql(_GENERIC_OBJECT_TYPE)}, array_distinct(map_keys({_PARSED_DOC_SQL})), NULL)"
    return _eval_with_parsed_json(column, _GENERIC_OBJECT_TYPE, keys_sql)


def element_keys(column: str) -> Column:
    """Return the distinct keys of the objects in a JSON array, or null for any other input."""
    schema = ArrayType(_GENERIC_OBJECT_TYPE)
    fallback_sql = f"try_cast({_build_variant_sql(column)} AS {schema.simpleString()})"
    objects_sql = (
        f"IF({_build_parse_check_sql(schema)}, {_PARSED_DOC_SQL}, {fallback_sql})"
    )
    keys_sql = f"transform(array_compact({objects_sql}), element -> map_keys(element))"
    return _eval_with_parsed_json(
        column, schema, f"array_distinct(flatten({keys_sql}))"
    )


def extract_json_strings(column: str, path: str) -> Column:
    """Return only the string elements of the JSON array at the dotted ``path``."""
    elements_sql = (
        f"try_variant_get({_build_variant_sql(column)}, '$.{path}', 'array<variant>')"
    )
    strings_sql = (
        f"filter({elements_sql}, element -> schema_of_variant(element) = 'STRING')"
    )
    return expr(f"transform({strings_sql}, element -> CAST(element AS string))")


def _parse_simple_record(column: str, schema: StructType) -> Column:
    """Parse a single object with only known keys and string or null values; otherwise null."""
    string_tail_pattern = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
    member_patterns = []
    for data_type, prefix_pattern in (
        (StringType, ""),
        (TimestampType, _ISO_DATE_PREFIX_PATTERN.removeprefix("^")),
    ):
        if key_pattern := "|".join(
            re.escape(f.name) for f in schema if isinstance(f.dataType, data_type)
        ):
            member_patterns.append(
                f'"(?:{key_pattern})": ?(?:"{prefix_pattern}{string_tail_pattern}|null)'
            )
    member_pattern = f"(?:{'|'.join(member_patterns)})"
    is_simple = col(f"`{column}`").rlike(
        rf"\A\{{{member_pattern}(?:, ?{member_pattern})*+\}}\z"
    )

    schema_with_corrupt_col = (
        StructType([*schema]).add("misfit", StringType()).simpleString()
    )
    parsed_sql = (
        f"from_json(`{column}`, '{schema_with_corrupt_col}', {_PARSER_OPTIONS})"
    )
    fields_sql = ", ".join(f"'{name}', parsed.`{name}`" for name in schema.names)
    record_sql = _build_let_sql(
        "parsed",
        parsed_sql,
        f"IF(parsed.misfit IS NULL, named_struct({fields_sql}), NULL)",
    )
    return when(is_simple, expr(record_sql))


def _eval_with_parsed_json(column: str, schema: DataType, body: str) -> Column:
    """Evaluate ``body`` with ``parsed.doc`` bound to the array ``[sentinel, document, sentinel]``.

    Spark's parsers ignore trailing content after the first value, but inside an array it is an
    error. The sentinels hold a hash of the input, so input that closes the array can't forge them.
    """
    prefix, suffix, _ = _build_sentinel_template("", schema)
    sentinel_sql = f"'{prefix}', seal, '{suffix}'"
    envelope_sql = f"""concat('{{"doc":[', {sentinel_sql}, ',', `{column}`, ',', {sentinel_sql}, ']}}')"""
    envelope_schema = f"doc array<{schema.simpleString()}>, misfit string"
    result_sql = _build_let_sql(
        "parsed",
        f"from_json({envelope_sql}, '{envelope_schema}', {_PARSER_OPTIONS})",
        body,
    )
    return expr(_build_let_sql("seal", _build_sentinel_sql(column), result_sql))


def _build_parse_check_sql(schema: DataType) -> str:
    sentinel_checks = (
        f"{_build_sentinel_template(f'get(parsed.doc, {index})', schema)[2]} = seal"
        for index in (0, 2)
    )
    return " AND ".join(
        ["parsed.misfit IS NULL", "array_size(parsed.doc) = 3", *sentinel_checks]
    )


def _build_sentinel_sql(column: str) -> str:
    return f"string(xxhash64(`{column}`))"


def _build_sentinel_template(value: str, schema: DataType) -> tuple[str, str, str]:
    """Return the first string leaf's JSON prefix and suffix, and SQL to read it from ``value``."""
    if isinstance(schema, ArrayType):
        prefix, suffix, accessor_sql = _build_sentinel_template(
            f"get({value}, 0)", schema.elementType
        )
        return f"[{prefix}", f"{suffix}]", accessor_sql
    if isinstance(schema, StringType):
        return '"', '"', value
    is_map = isinstance(schema, MapType)
    key, data_type = (
        ("seal", schema.valueType) if is_map else (schema[0].name, schema[0].dataType)
    )
    prefix, suffix, accessor_sql = _build_sentinel_template(
        f"{value}['{key}']", data_type
    )
    return f'{{"{key}":{prefix}', f"{suffix}}}", accessor_sql


def _build_variant_sql(column: str) -> str:
    envelope_sql = (
        f"""concat('[', `{column}`, ',"', {_build_sentinel_sql(column)}, '"]')"""
    )
    docs_sql = f"try_cast(try_parse_json({envelope_sql}) AS array<variant>)"
    is_well_formed = (
        f"array_size(docs) = 2 AND string(get(docs, 1)) = {_build_sentinel_sql(column)}"
    )
    return _build_let_sql("docs", docs_sql, f"IF({is_well_formed}, get(docs, 0), NULL)")


def _build_type_check_sql(variant: str, path: str, schema: DataType) -> str:
    """Build type checks, as ``from_json`` coerces anything to string and numbers to timestamps."""
    if isinstance(schema, StructType):
        return " AND ".join(
            _build_type_check_sql(variant, f"{path}.{f.name}", f.dataType)
            for f in schema
        )
    if isinstance(schema, ArrayType):
        elements_sql = f"try_variant_get({variant}, '{path}', 'array<variant>')"
        check_sql = f"forall({elements_sql}, element -> {_build_type_check_sql('element', '$', schema.elementType)})"
    elif isinstance(schema, StringType):
        check_sql = f"schema_of_variant(try_variant_get({variant}, '{path}')) IN ('STRING', 'VOID')"
    elif isinstance(schema, TimestampType):
        check_sql = f"try_variant_get({variant}, '{path}', 'string') RLIKE '{_ISO_DATE_PREFIX_PATTERN}'"
    else:
        return "true"
    return f"({check_sql}) IS NOT FALSE"


def _build_let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _build_container_check_sql(value: str, schema: DataType) -> str:
    if isinstance(schema, ArrayType):
        return f"exists({value}, element -> {_build_container_check_sql('element', schema.elementType)})"
    if isinstance(schema, StructType):
        return " OR ".join(
            _build_container_check_sql(f"{value}.`{f.name}`", f.dataType)
            for f in schema
        )
    return f"ascii({value}) IN ({ord('{')}, {ord('[')})"


def _build_variant_extract_sql(variant: str, path: str, schema: DataType) -> str:
    if isinstance(schema, ArrayType):
        elements_sql = f"try_variant_get({variant}, '{path}', 'array<variant>')"
        element_sql = _build_variant_extract_sql("element", "$", schema.elementType)
        return f"transform({elements_sql}, element -> {element_sql})"
    if isinstance(schema, StructType):
        field_exprs = (
            f"'{f.name}', {_build_variant_extract_sql(variant, f'{path}.{f.name}', f.dataType)}"
            for f in schema
        )
        return f"named_struct({', '.join(field_exprs)})"
    is_container = (
        f"endswith(schema_of_variant(try_variant_get({variant}, '{path}')), '>')"
    )
    return f"IF({is_container}, NULL, try_variant_get({variant}, '{path}', 'string'))"

"""Validate tool arguments against a JSON Schema using built-in Spark SQL expressions on a variant."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from airshed.functions.sql import literal, format_literals

Schema = Mapping[str, Any]

EMPTY_ERRORS = "cast(array() AS array<string>)"

# Keyword -> (JSON type it applies to, SQL template for the measured value, operator that signals a violation).
_LIMIT_KEYWORDS = {
    "minimum": ("number", "try_cast({} AS double)", "<"),
    "maximum": ("number", "try_cast({} AS double)", ">"),
    "minLength": ("string", "length(try_cast({} AS string))", "<"),
    "maxLength": ("string", "length(try_cast({} AS string))", ">"),
    "minItems": ("array", "size(try_cast({} AS array<variant>))", "<"),
    "maxItems": ("array", "size(try_cast({} AS array<variant>))", ">"),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_LIMIT_KEYWORDS,
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# JSON type -> regex matching the prefix of the type name returned by schema_of_variant.
_VARIANT_TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "null": "VOID",
}


def error_if(condition: str, message: str) -> str:
    """Return SQL for an array containing the ``message`` expression if ``condition`` is true, else an empty array."""
    return f"IF({condition}, array({message}), {EMPTY_ERRORS})"


def _has_type(value: str, json_type: str) -> str:
    if json_type == "integer":
        return f"({_has_type(value, 'number')} AND try_cast({value} AS double) % 1 = 0)"
    return f"schema_of_variant({value}) RLIKE '^({_VARIANT_TYPE_PATTERNS[json_type]})'"


def schema_violations(
    value: str, schema: Schema, path: str = "'$'", depth: int = 0
) -> str:
    """Return SQL for an array with one ``path: keyword`` error per schema rule that a variant violates.

    A missing value has no violations. Unsupported keywords raise ``ValueError``, so a schema is never
    only partially enforced.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    return f"concat({', '.join([EMPTY_ERRORS, *_build_checks(value, schema, path, depth)])})"


def _build_checks(value: str, schema: Schema, path: str, depth: int) -> Iterator[str]:
    def violation_if(condition: str, keyword: str, error_path: str = path) -> str:
        return error_if(condition, f"concat({error_path}, ': {keyword}')")

    def validate_each(items: str, errors: str) -> str:
        return f"coalesce(flatten(transform({items}, (item{depth}, i{depth}) -> {errors})), {EMPTY_ERRORS})"

    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield violation_if(
            f"NOT ({' OR '.join(_has_type(value, json_type) for json_type in json_types)})",
            "type",
        )
    if "enum" in schema:
        allowed = ", ".join(
            f"to_json(parse_json({literal(json.dumps(choice))}))"
            for choice in schema["enum"]
        )
        yield violation_if(
            f"NOT array_contains(array({allowed}), to_json({value}))", "enum"
        )
    if "pattern" in schema:
        mismatch = f"try_cast({value} AS string) NOT RLIKE {literal(schema['pattern'])}"
        yield violation_if(f"{_has_type(value, 'string')} AND {mismatch}", "pattern")
    for keyword, (json_type, template, op) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield violation_if(
                f"{_has_type(value, json_type)} AND {template.format(value)} {op} {literal(schema[keyword])}",
                keyword,
            )

    fields = f"try_cast({value} AS map<string, variant>)"
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        missing = f"NOT map_contains_key({fields}, {literal(name)})"
        yield violation_if(
            missing, "required", f"concat({path}, {literal('.' + name)})"
        )
    for name, subschema in properties.items():
        field = f"try_element_at({fields}, {literal(name)})"
        yield schema_violations(
            field, subschema, f"concat({path}, {literal('.' + name)})", depth + 1
        )
    if (extra_schema := schema.get("additionalProperties", True)) is not True:
        declared = f"cast(array({format_literals(properties)}) AS array<string>)"
        extra_entries = f"filter(map_entries({fields}), entry -> NOT array_contains({declared}, entry.key))"
        entry_path = f"concat({path}, '.', item{depth}.key)"
        disallowed_error = violation_if("true", "additionalProperties", entry_path)
        yield validate_each(
            extra_entries,
            (
                disallowed_error
                if extra_schema is False
                else schema_violations(
                    f"item{depth}.value", extra_schema, entry_path, depth + 1
                )
            ),
        )
    if "items" in schema:
        item_errors = schema_violations(
            f"item{depth}",
            schema["items"],
            f"concat({path}, '[', i{depth}, ']')",
            depth + 1,
        )
        yield validate_each(f"try_cast({value} AS array<variant>)", item_errors)

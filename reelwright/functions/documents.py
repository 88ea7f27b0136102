"""Strict, typed access to JSON documents.

``from_json`` accepts trailing garbage, coerces numbers to strings and drops an entire array if one
element is malformed. These helpers use the variant type instead, so each field is validated independently.
"""

FieldSchema = str | list[dict]

# The JSON types accepted for each declared type, as reported by schema_of_variant.
_NUMERIC_TYPE_PREDICATE = "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": _NUMERIC_TYPE_PREDICATE,
    "bigint": _NUMERIC_TYPE_PREDICATE,
    "double": _NUMERIC_TYPE_PREDICATE,
}


def parse_json_object(text: str) -> str:
    """Parse the text as a variant, returning null unless it is exactly one non-empty JSON object.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel, which is the second element only if nothing follows the object.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_fully_parsed = f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({text})"
    parsed = f"transform(array({wrapped}), sealed -> if({is_fully_parsed}, variant_get(sealed, '$[0]'), NULL))[0]"
    return rf"""if({text} RLIKE r'^\s*\{{\s*"', {parsed}, NULL)"""


def extract_field(document: str, path: str, schema: FieldSchema) -> str:
    """Extract the field at a dotted path, typed according to ``schema``.

    A schema is a type name, or ``[{name: schema}]`` for an array of objects. A missing field, null or type
    mismatch yields null, or an empty array for array schemas. JSON has a single number type, so ``120.0`` and
    ``1.5e7`` are valid integers; fractional or out-of-range values are type mismatches.
    """
    if isinstance(schema, str):
        value, as_double = (
            f"try_variant_get({document}, '$.{path}', '{dtype}')"
            for dtype in (schema, "double")
        )
        type_matches = f"schema_of_variant(try_variant_get({document}, '$.{path}')) {_TYPE_PREDICATES[schema]}"
        if schema in ("int", "bigint"):
            type_matches += f" AND {value} = {as_double}"
        return f"if({type_matches}, {value}, NULL)"
    fields = ", ".join(
        f"'{name}', {extract_field('entry', name, field)}"
        for name, field in schema[0].items()
    )
    entries = (
        f"coalesce(try_variant_get({document}, '$.{path}', 'array<variant>'), array())"
    )
    return f"transform({entries}, entry -> named_struct({fields}))"

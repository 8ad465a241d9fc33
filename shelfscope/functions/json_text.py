"""Strict JSON parsing that preserves value types and the original text of numbers.

When reading values as strings, ``from_json`` rewrites numbers (1.50 as 1.5, 1e999 as
Infinity), rejects long ones, and makes strings indistinguishable from other types. To
avoid this, a document is first *tagged*: numbers become strings, and both strings and
numbers get a type prefix. ``get_json_text`` and ``get_json_type`` decode a tagged value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    when,
)

from shelfscope.functions.arrays import evaluate_once
from shelfscope.functions.columns import ColumnOrName, column

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Matches are contiguous, so tagging stops at the first malformed token and leaves it for the parser to reject.
_NEXT_SCALAR = rf'\G((?:[^"0-9-]++|"{STRING_CONTENT}"\s*+:)*+)(?:(")({STRING_CONTENT})"|({_NUMBER})(?=\s*+[,\]}}]))'
_TAGGED_SCALAR = rf'("{STRING_CONTENT}":)|(")\\"/({STRING_CONTENT}")|"/([^"]*+)"'
_STRING_TAG, _NUMBER_TAG = '"/', "/"


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse text with ``schema``, returning null unless it is exactly one valid JSON value.

    On its own, ``from_json`` ignores trailing content and coerces between an object
    and a single-object array. Parsing the text as the first element of a two-element
    wrapper array prevents both, unless the text itself closes that array. The few
    inputs that could do so get an extra check.
    """
    return _parse_single_value(column(text), column(text), schema)


def parse_tagged_json(text: ColumnOrName, schema: str) -> Column:
    """Parse an object or array like ``parse_strict_json``, returning tagged values for the strings in ``schema``."""
    return _parse_single_value(
        column(text),
        regexp_replace(column(text), _NEXT_SCALAR, r'$1"\\$2/$3$4"'),
        schema,
    )


def _parse_single_value(raw_text: Column, text: Column, schema: str) -> Column:
    closes_wrapper = (
        raw_text.rlike(r"null\s*+\]")
        & json_array_length(concat(lit("["), text)).isNotNull()
    )
    return evaluate_once(
        from_json(
            concat(lit("["), text, lit(",null]")),
            f"array<{schema}>",
            _STRICT_JSON_OPTIONS,
        ),
        lambda pair: when(
            (size(pair) == 2) & get(pair, 1).isNull() & ~closes_wrapper, get(pair, 0)
        ),
    )


def is_object(tagged_value: Column) -> Column:
    """Check whether a tagged value is a JSON object. Parsing one with ``from_json`` yields tagged members."""
    return tagged_value.startswith("{")


def get_json_type(tagged_value: Column) -> Column:
    """Return the JSON type of a tagged value: 'string', 'number', 'array', 'object', 'null' or 'boolean'."""
    json_type = when(tagged_value.isNull(), "null")
    for prefix, type_name in {
        _STRING_TAG: "string",
        _NUMBER_TAG: "number",
        "[": "array",
        "{": "object",
    }.items():
        json_type = json_type.when(tagged_value.startswith(prefix), type_name)
    return json_type.otherwise("boolean")


def get_json_text(tagged_value: Column) -> Column:
    """Return a string's content, null for null, or compact JSON with numbers as written for any other type."""
    return (
        when(
            tagged_value.startswith(_STRING_TAG),
            substr(tagged_value, lit(len(_STRING_TAG) + 1)),
        )
        .when(
            tagged_value.startswith(_NUMBER_TAG),
            substr(tagged_value, lit(len(_NUMBER_TAG) + 1)),
        )
        .otherwise(regexp_replace(tagged_value, _TAGGED_SCALAR, "$1$2$3$4"))
    )


def unescape_surrogate_pairs(text: Column) -> Column:
    """Replace escaped surrogate pairs in Spark-generated JSON with the literal characters, such as emoji."""
    escaped_text = replace(
        regexp_replace(text, r"(\\uD[89A-F])|(\\\\?)", "$1$2$2"), lit('"'), lit('\\"')
    )
    return get(
        from_json(concat(lit('["'), escaped_text, lit('"]')), "array<string>"), 0
    )


def extract_string_elements(json_array: Column) -> Column:
    """Return the string elements of a valid JSON array, in order."""
    # Parsing as array<string> loses type information, so prefix strings with a letter no other value starts with.
    prefixed = from_json(
        regexp_replace(json_array, f'"({STRING_CONTENT})"', '"s$1"'), "array<string>"
    )
    return transform(
        F.filter(prefixed, lambda text: text.startswith("s")),
        lambda text: substr(text, lit(2)),
    )

"""Strict JSON parsing and validation.

``from_json`` is lenient: it ignores trailing content after the first value, and a string column hides whether a value
was quoted. The feed needs both distinctions, so these functions restore them. ``from_json`` also rounds numbers and
rejects very long or deeply nested values, so values that must be preserved exactly are extracted as raw text instead.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_KEY = rf'"{_STRING_CONTENT}"\s*+:'
_KEY_OR_STRING_VALUE = rf'({_KEY})|("){_STRING_CONTENT}(")'
# From the end of the previous match: punctuation, literals and keys, then a string value or a run of digits.
_UP_TO_NEXT_VALUE = (
    rf'\G((?:[^"1-9]++|{_KEY})*+)(?:(?<open>"){_STRING_CONTENT}(")|[1-9][0-9]*+)'
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
# Matches a string, or a container nested up to eight levels; deeper ones are tokenized one bracket at a time.
_SHALLOW_VALUE = reduce(
    lambda inner, _: rf'{_STRING}|[\[{{](?:[^"\[\]{{}}]++|{inner})*+[\]}}]',
    range(8),
    _STRING,
)
_SEGMENT_OR_DELIMITER = rf'(?:[^"\[\]{{}},]++|{_SHALLOW_VALUE})++|[\[\]{{}},]'
_WHITESPACE = " \t\n\r"

_TOKENS_ONLY = rf'\A(?:[\[\]{{}},:{_WHITESPACE}]++|"{_STRING_CONTENT}"|{_SCALAR})*+\z'
# These rules reduce each scalar or empty container to "v", separated by commas in arrays and semicolons in objects.
_TO_SKELETON = [
    (_STRING, '"'),
    (_SCALAR, "v"),
    (r"\s++", ""),
    (r"\[]|\{}", "v"),
    (r'\{":', "("),
    (',":', ";"),
    ('"', "v"),
]
_SKELETON = r"\A[\[(]*+v[\]}]*+(?:[,;][\[(]*+v[\]}]*+)*+\z"


def parse(text: Column | str, schema: DataType | str, **options: str) -> Column:
    """Call ``from_json`` with Spark's non-standard JSON extensions disabled."""
    return F.from_json(text, schema, {**_STANDARD_JSON, **options})


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object in valid UTF-8. Never returns null.

    The text is parsed as the first element of an array, followed by its hash as a sentinel. The sentinel ends up
    second only if the object is complete and has no trailing content. The parser may reject text just for being too
    large, so rejected text falls back to a grammar check.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = parse(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    sentinel_matches = F.slice(elements, 2, 2) == F.array(sentinel)
    return F.coalesce(
        F.is_valid_utf8(text)
        & text.rlike(r"\A\s*\{")
        & (sentinel_matches | _is_valid_json(text)),
        F.lit(False),
    )


def _is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is a single JSON value of any size: valid tokens, valid order and balanced brackets."""
    skeleton = reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), _TO_SKELETON, text
    )

    def update_stack(stack: Column, token: Column) -> Column:
        top_and_token = F.concat(F.left(stack, F.lit(1)), token)
        return (
            F.when(token.isin("[", "("), F.concat(token, stack))
            .when(top_and_token.isin("[]", "(}"), F.substr(stack, F.lit(2)))
            .when(top_and_token.isin("[,", "(;") | (token == "v"), stack)
        )

    def is_well_formed(tokens: Column) -> Column:
        return tokens.rlike(_SKELETON) & (
            F.aggregate(F.split(tokens, ""), F.lit(""), update_stack) == ""
        )

    return text.rlike(_TOKENS_ONLY) & _evaluate_once(skeleton, is_well_formed)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``. Binding ``value`` to a lambda variable stops Spark re-evaluating it on each use."""
    return F.get(F.transform(F.array(value), func), 0)


def extract_array_elements(json_array: Column) -> Column:
    """Extract the raw text of each element of a well-formed JSON array. Returns null for any other value."""
    return _split_items(json_array, "[")


def extract_raw_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract an array with the last raw value of each key in a well-formed JSON object; missing keys give null."""

    def look_up_values(members: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            return F.try_element_at(
                F.filter(members, lambda member: member["key"] == key), F.lit(-1)
            )["value"]

        return F.transform(F.lit(list(keys)), get_last_value)

    return _evaluate_once(_extract_members(text), look_up_values)


def as_text(raw: Column) -> Column:
    """Convert a raw JSON value to text: unescape strings, map JSON null to SQL null, and minify anything else."""
    minified = F.regexp_replace(raw, rf"({_STRING})|\s++", "$1")
    return F.when(raw.startswith('"'), _unquote(raw)).when(raw != "null", minified)


def _unquote(string: Column) -> Column:
    unescaped = F.get(
        parse(F.concat(F.lit("["), string, F.lit("]")), "array<string>"), 0
    )
    return F.when(string.contains("\\"), unescaped).otherwise(
        F.substring(string, 2, F.length(string) - 2)
    )


def _extract_members(text: Column) -> Column:
    def parse_member(item: Column) -> Column:
        key = _evaluate_once(F.regexp_extract(item, _STRING, 0), _unquote)
        return F.struct(
            key.alias("key"),
            F.regexp_extract(item, rf"(?s){_STRING}\s*+:\s*+(.*)", 1).alias("value"),
        )

    return F.transform(_split_items(text, "{"), parse_member)


def _split_items(text: Column, open_bracket: str) -> Column:
    """Split a well-formed JSON container on top-level commas. Returns null unless it starts with ``open_bracket``."""

    def tokenize(container: Column) -> Column:
        body = F.substring(container, 2, F.length(container) - 2)
        return F.when(
            container.startswith(open_bracket),
            F.regexp_extract_all(body, F.lit(_SEGMENT_OR_DELIMITER), 0),
        )

    def mark_top_level_comma(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        output_token = F.when((token == ",") & (acc["depth"] == 0), "\0").otherwise(
            token
        )
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], output_token).alias("text")
        )

    def split_on_commas(tokens: Column) -> Column:
        delimited = F.aggregate(
            tokens,
            F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")),
            mark_top_level_comma,
        )["text"]
        is_deeply_nested = F.arrays_overlap(tokens, F.lit(["[", "{"]))
        return F.when(is_deeply_nested, F.split(delimited, "\0")).otherwise(
            F.array_remove(tokens, ",")
        )

    items = _evaluate_once(
        _evaluate_once(F.btrim(text, F.lit(_WHITESPACE)), tokenize), split_on_commas
    )
    return F.array_remove(
        F.transform(items, lambda item: F.btrim(item, F.lit(_WHITESPACE))), ""
    )


def parse_strict(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct, or return null if it fails ``is_object`` or has a type mismatch with ``schema``.

    This is the fast path for valid payloads: it parses only once, using the same sentinel check as ``is_object``.
    """
    sentinel = F.xxhash64(text)
    wrapped_text = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    item_schema = StructType([*schema, StructField("_seal", LongType())])
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("error", StringType()),
        ]
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            F.get(parsed["items"], 1)["_seal"] == sentinel
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    parsed = F.when(
        F.is_valid_utf8(text),
        parse(wrapped_text, envelope_schema, columnNameOfCorruptRecord="error"),
    )
    return _evaluate_once(parsed, unwrap)


def blank_strings(text: Column) -> Column:
    """Replace every string value in well-formed JSON with an empty string, preserving keys and other values.

    When the result is parsed into string columns, each value's JSON type can be recovered: see ``infer_json_type``.
    """
    return F.regexp_replace(text, _KEY_OR_STRING_VALUE, "$1$2$3")


def shape(text: Column) -> Column:
    """Normalise ``text`` by replacing each string value's content and each run of significant digits with 1.

    The result has the same keys and types, and is well-formed if and only if the input is. Millions of messages share
    a few shapes, so structural checks only need to run on the distinct shapes. Returns null for invalid UTF-8.
    """
    return F.when(
        F.is_valid_utf8(text), F.regexp_replace(text, _UP_TO_NEXT_VALUE, "$1${open}1$3")
    )


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from the output of ``blank_strings``."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )


def count_keys(text: Column) -> Column:
    """Count the distinct top-level keys of a well-formed JSON object. Returns null for any other value."""
    return F.array_size(
        F.array_distinct(
            F.coalesce(F.json_object_keys(text), _extract_members(text)["key"])
        )
    )

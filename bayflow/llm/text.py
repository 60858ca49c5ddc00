"""Column expressions for text normalisation and word tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD = r"[\p{L}\p{M}\p{N}]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so that tasks don't fail on malformed UTF-8. Null becomes empty bytes."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Extract ``pattern`` matches (alphanumeric runs by default) from lower-cased text. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0)


def hash_tokens(tokens: Column) -> Column:
    """Return the 64-bit hash of each array element."""
    return F.transform(tokens, lambda token: F.xxhash64(token))


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("long")

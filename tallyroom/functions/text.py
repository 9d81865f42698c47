"""Decoding and comparing text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    collate,
    decode,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
)

# Windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F; unassigned bytes map to the same-valued code point.
WINDOWS_1252_UPPER = {
    byte: bytes([byte]).decode("cp1252", "ignore") or chr(byte)
    for byte in range(0x80, 0xA0)
}

# Maps accented lowercase Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: plain[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(plain := unicodedata.normalize("NFD", letter)) > 1
}


def decode_windows_1252(content: Column) -> Column:
    """Decode bytes as Windows-1252, which many exporters label latin1 and Spark does not support."""
    text = decode(content, "ISO-8859-1")
    latin1_chars = "".join(map(chr, WINDOWS_1252_UPPER))
    cp1252_chars = "".join(WINDOWS_1252_UPPER.values())
    # Replacing only the few characters that occur is several times faster than translating the whole text.
    matches = array_distinct(regexp_extract_all(text, lit(r"[\x80-\x9F]"), 0))
    return aggregate(
        matches,
        text,
        lambda acc, char: replace(
            acc, char, translate(char, latin1_chars, cp1252_chars)
        ),
    )


def collate_ignore_case_and_accents(text: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation for comparisons, grouping and joins. Spaces remain significant.

    Collated text is sorted instead of hashed and prevents predicate pushdown, so on a large table it is
    cheapest to aggregate by the exact text first and collate the few distinct values that remain.
    """
    return collate(text, "UNICODE_CI_AI")


def name_key(name: Column) -> Column:
    """Normalize a name by lowercasing it and removing accents, punctuation and whitespace; null if nothing remains."""
    normalized = translate(
        lower(name), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return nullif(regexp_replace(normalized, r"[^\p{L}\p{N}]+", ""), lit(""))

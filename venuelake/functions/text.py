"""Column functions for cleaning, comparing and converting text, with Unicode-aware whitespace and case handling."""

import re
import unicodedata
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    concat,
    encode,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_validate_utf8,
    upper,
    when,
)

from venuelake.functions.columns import ColumnOrName, as_column, constant, let

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
# The Unicode blocks of combining diacritical marks. Other marks, such as Thai or Devanagari vowels, are not accents.
_ACCENTS = r"[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f]+"
# A Hangul syllable's code point encodes its initial consonant, vowel and optional final consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_HANGUL_INITIALS = list(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = list(map(chr, range(0x1161, 0x1176)))
_HANGUL_FINALS = ["", *map(chr, range(0x11A8, 0x11C3))]


def trim(text: ColumnOrName) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: ColumnOrName) -> Column:
    """Return true unless the text is null or blank."""
    return coalesce(as_column(text).rlike(r"(?U)\S"), lit(False))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def replace(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, lit(old), lit(new))


def remove(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, lit(substring))
    return as_column(text)


def stored_form(text: ColumnOrName) -> Column:
    """Normalize text for the catalog by removing backslashes and replacing null with an empty string."""
    return null_to_empty(remove(text, "\\"))


def content_key(text: ColumnOrName) -> Column:
    """Build a surrogate key for rows without a provider ID: the MD5 of the uppercased, trimmed text."""
    return md5(trim(upper(text)))


class _Decompositions(NamedTuple):
    """Lookup tables for Unicode canonical decomposition with accents removed. Hangul is decomposed algorithmically."""

    to_one: dict[str, str]
    to_several: dict[str, str]
    mark_classes: dict[str, int]


@cache
def _decompositions() -> _Decompositions:
    tables = _Decompositions({}, {}, {})
    for character in map(chr, range(0xC0, 0x2FB00)):
        if unicodedata.combining(character):
            tables.mark_classes[character] = unicodedata.combining(character)
        if (
            not unicodedata.is_normalized("NFD", character)
            and ord(character) not in _HANGUL_SYLLABLES
        ):
            decomposed = re.sub(_ACCENTS, "", unicodedata.normalize("NFD", character))
            if decomposed:
                (tables.to_one if len(decomposed) == 1 else tables.to_several)[
                    character
                ] = decomposed
    return tables


def fold(text: ColumnOrName) -> Column:
    """Build a case- and accent-insensitive comparison key, preserving whitespace and punctuation.

    Handles composed and decomposed text in any script. An accent-insensitive collation is unsuitable:
    it would equate non-breaking and regular spaces, ignore control characters and prevent hash aggregation.
    """
    text = as_column(text)
    single_char_map = _decompositions().to_one
    # Uppercase first so a sharp s equals "ss". Spark would optimize away an upper() directly inside a lower().
    uppercased = replace(upper(text), "\N{LATIN CAPITAL LETTER SHARP S}", "SS")
    unaccented = regexp_replace(
        translate(
            uppercased, "".join(single_char_map), "".join(single_char_map.values())
        ),
        _ACCENTS,
        "",
    )
    # The steps above cover Latin, Greek and Cyrillic. Only other scripts need per-character normalization.
    canonical = when(
        text.rlike(r"[^\x00-\u0482\u1e00-\u206f]"), _normalize_nfd(unaccented)
    ).otherwise(unaccented)
    return lower(when(length(text) == octet_length(text), text).otherwise(canonical))


def _normalize_nfd(text: Column) -> Column:
    """Decompose characters and reorder combining marks (Unicode NFD). Spark has no built-in function for this."""
    _, multi_char_map, mark_classes = _decompositions()
    decomposition_map = constant(multi_char_map, "map<string, string>")
    combining_classes = constant(mark_classes, "map<string, int>")

    def decompose(character: Column) -> Column:
        offset = F.ascii(character) - _HANGUL_SYLLABLES.start
        jamo_indexes = (
            offset / (len(_HANGUL_VOWELS) * len(_HANGUL_FINALS)),
            offset / len(_HANGUL_FINALS) % len(_HANGUL_VOWELS),
            offset % len(_HANGUL_FINALS),
        )
        jamo_tables = (
            constant(letters, "array<string>")
            for letters in (_HANGUL_INITIALS, _HANGUL_VOWELS, _HANGUL_FINALS)
        )
        decomposed_syllable = concat(
            *(
                get(letters, index.cast("int"))
                for letters, index in zip(jamo_tables, jamo_indexes)
            )
        )
        return coalesce(
            when(offset.between(0, len(_HANGUL_SYLLABLES) - 1), decomposed_syllable),
            decomposition_map[character],
            character,
        )

    def sort_marks(run: Column) -> Column:
        sortable_marks = transform(
            split(run, ""),
            lambda mark, index: struct(
                combining_classes[mark], index, mark.alias("mark")
            ),
        )
        return when(
            run.rlike(r"\A\p{M}{2}"), array_join(sort_array(sortable_marks)["mark"], "")
        ).otherwise(run)

    marks = "".join(mark_classes)
    decomposed = array_join(transform(split(text, ""), decompose), "")
    runs = regexp_extract_all(decomposed, lit(rf"\P{{M}}+|[{marks}]+|."), 0)
    return array_join(transform(runs, sort_marks), "")


def label_key(name: ColumnOrName) -> Column:
    """Trim and lowercase a dish or category name; null if it is blank."""
    return when(has_content(name), lower(trim(name)))


def to_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double; null for other input, such as ``4,5``, ``1e3`` or ``NaN``."""
    return regexp_extract(text, rf"(?U)\A\s*+({DECIMAL})\s*+\z", 1).try_cast("double")


def to_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null if it is invalid."""
    return regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def collapse_breaks(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace and ``^`` to a newline if it contains a ``^``, otherwise to a space."""
    single_spaced = regexp_replace(text, r"(?U)\s+", " ")
    return trim(regexp_replace(single_spaced, r" ?\^[ ^]*", "\n"))


def html_to_text(markup: ColumnOrName) -> Column:
    """Strip HTML tags, inserting a line break at closing tags. Entities and multi-line tags are kept."""
    with_breaks = replace(null_to_empty(markup), "</", " ^</")
    # The second alternative consumes a line without ">" in one match, which keeps the scan linear.
    return collapse_breaks(regexp_replace(with_breaks, r"<[^>\n]*+>|(<[^>\n]*+)", "$1"))


def squash_whitespace(text: ColumnOrName) -> Column:
    """Join lines with commas and collapse each run of whitespace to a single space."""
    single_line = replace(remove(text, "\t", "\r"), "\n", ", ")
    return F.trim(regexp_replace(single_line, r"(?U)\s+", " "))


def keep_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits and dots."""
    return regexp_replace(text, r"[^0-9.]+", "")


def keep_letters(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII letters and underscores."""
    return regexp_replace(text, r"[^A-Za-z_]+", "")


def safe_name(text: ColumnOrName) -> Column:
    """Sanitize a column or directory name: trim it and replace all but ASCII letters and digits with ``_``."""
    return regexp_replace(trim(text), r"[^A-Za-z0-9]", "_")


def repair_encoding(text: ColumnOrName) -> Column:
    """Repair one round of mojibake caused by decoding UTF-8 as Latin-1. Other text is left unchanged."""
    text = as_column(text)
    may_be_mojibake = text.rlike(r"\A[\x00-\x7f]*+[\xc2-\xf4][\x00-\xff]*+\z")
    repaired = try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    return coalesce(when(may_be_mojibake, repaired), text)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into words normalized by :func:`fold`. Apostrophes are removed and ``&`` becomes ``and``."""
    normalized = replace(
        regexp_replace(fold(text), "['\N{RIGHT SINGLE QUOTATION MARK}]", ""),
        "&",
        " and ",
    )
    return regexp_extract_all(
        null_to_empty(normalized), lit(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"), 0
    )


def typo_keys(key: ColumnOrName) -> Column:
    """Build blocking keys: order-independent hashes of the full text, then of each single-character deletion.

    Strings one edit apart share a key. So do anagrams, which callers must filter out by edit distance.
    """

    def build_keys(char_hashes: Column) -> Column:
        hash_sum = aggregate(
            char_hashes, lit(0).cast("long"), lambda acc, char_hash: acc + char_hash
        )
        deletion_hashes = array_distinct(array_prepend(char_hashes, 0))
        return let(
            hash_sum,
            lambda total: transform(
                deletion_hashes, lambda char_hash: total - char_hash
            ),
        )

    return let(
        transform(split(key, ""), lambda character: F.hash(character)), build_keys
    )

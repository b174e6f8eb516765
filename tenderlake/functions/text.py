"""Text normalization, hashing and tokenization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

# The 29 Unicode whitespace code points. By default, Spark's `trim` removes only ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same set as a regex character class. Ranges match much faster than a list of characters.
WHITE_SPACE_CLASS = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]"


def has_visible_ascii_ends(text: Column) -> Column:
    """Check whether the text starts and ends with visible ASCII, to skip an expensive trim."""
    return text.between("!", "~") & substring(text, -1, 1).between("!", "~")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return when(has_visible_ascii_ends(text), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def clean_text(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    trimmed = nullif(btrim(text, lit(WHITE_SPACE)), lit(""))
    return when(has_visible_ascii_ends(text), text).otherwise(trimmed)


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text after lowercasing and collapsing whitespace.

    Grouping by the digest avoids shuffling arbitrarily long texts.
    """
    # Skip single ASCII spaces, which are by far the most common case and need no replacement.
    whitespace_pattern = f"(?! [!-~]){WHITE_SPACE_CLASS}+"
    return unhex(sha2(lower(regexp_replace(text, whitespace_pattern, " ")), 256))


@cache
def _build_accent_map() -> dict[str, str]:
    """Map accented lowercase letters to their a-z base letters using NFD decomposition."""
    letters = filter(str.islower, map(chr, range(0xC0, 0x2000)))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return {letter: base for letter, base in base_letters.items() if base.isascii()}


def fold(text: Column) -> Column:
    """Lowercase the text and strip accents, whether precomposed or combining."""
    accent_map = _build_accent_map()
    translated = translate(
        lower(text), "".join(accent_map), "".join(accent_map.values())
    )
    return regexp_replace(translated, r"\p{M}+", "")


def words(text: Column, *, digits: bool = False, min_length: int = 1) -> Column:
    """Fold case and accents, then tokenize into sequences of letters and, optionally, digits."""
    char_class = "a-z0-9" if digits else "a-z"
    return regexp_extract_all(fold(text), lit(f"[{char_class}]{{{min_length},}}"), 0)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )

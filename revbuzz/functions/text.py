"""Text column functions, all JVM-side regular expressions.

Whitespace follows Python's str.isspace: tab to carriage return, U+001C to
U+0020, U+0085 and the Unicode separators (category Z: U+00A0, U+1680,
U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000). Spark's trim only
removes spaces and its \\s only ASCII whitespace, hence the explicit class.
Words and terms are maximal runs of Unicode letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NOT_WS_RUN = r"[^\t-\r\x1c-\x20\x85\p{Z}]+"
ALNUM = r"[\p{L}\p{N}]"
TERM = r"[\p{L}\p{N}]+"

_REGEX_SPECIALS = "\\^$.|?*+()[]{}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove outer whitespace, keep inner whitespace; null stays null."""
    return F.regexp_replace(_col(c), rf"\A{WS}+|{WS}+\z", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Strip, then turn every inner whitespace run into one U+0020."""
    return F.regexp_replace(strip_text(c), f"{WS}+", " ")


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.regexp_count(_col(c), F.lit(NOT_WS_RUN))


def normalise_code(c: Column | str, upper: bool) -> Column:
    """Facet code: outer whitespace removed, then upper- or lower-cased."""
    stripped = strip_text(c)
    return F.upper(stripped) if upper else F.lower(stripped)


def regex_escape(text: str) -> str:
    """Escape a literal for Java regular expressions."""
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in text)


def whole_word_pattern(literal: str) -> str:
    """Regex matching `literal` (lower-cased) with no letter or digit beside it."""
    return rf"(?<!{ALNUM}){regex_escape(literal.lower())}(?!{ALNUM})"


def contains_whole_word(text: Column | str, literal: str) -> Column:
    """True if lower(text) holds lower(literal) bounded by non-alphanumerics."""
    return F.lower(_col(text)).rlike(whole_word_pattern(literal))


def contains_whole_word_col(text: Column, literal: Column) -> Column:
    """Like contains_whole_word with a per-row literal (e.g. a device name)."""
    lowered, needle = F.lower(text), F.lower(literal)
    escaped = F.regexp_replace(needle, r"([\\^$.|?*+()\[\]{}])", r"\\$1")
    pattern = F.concat(F.lit(f"(?<!{ALNUM})"), escaped, F.lit(f"(?!{ALNUM})"))
    # A plain substring test first: the per-row pattern is compiled only for
    # rows that hold the literal at all.
    return (F.instr(lowered, needle) > 0) & F.rlike(lowered, pattern)


def terms(c: Column | str) -> Column:
    """Array of lower-cased terms (maximal letter/digit runs)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM), 0)


def first_term(c: Column | str) -> Column:
    """The first lower-cased term of a string, null if it has none."""
    t = F.regexp_extract(F.lower(_col(c)), TERM, 0)
    return F.when(t != "", t)


def strip_repost_prefix(c: Column | str) -> Column:
    """Remove leading 'RT @handle: ' prefixes, repeatedly; nothing else changes."""
    return F.regexp_replace(_col(c), r"\A(?:RT @[\p{L}\p{N}_]+: )+", "")

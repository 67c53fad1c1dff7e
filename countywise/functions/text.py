"""Line splitting, tokenization and normalization for scraped text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode line break, plus the file, group and record separators.
_LINE_BREAK = r"\R|[\x1c\x1d\x1e]"
# Unicode whitespace, including non-breaking spaces and the four ASCII separators.
_SPACES = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"
_FOOTNOTE_MARK = r"\[[^\]]*\]"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(text: Column) -> Column:
    """Split on Unicode line breaks. A trailing line break does not add an empty line."""
    lines = F.split(text, _LINE_BREAK)
    ends_with_break = full_match(F.right(text, F.lit(1)), f"(?:{_LINE_BREAK})?")
    return F.slice(lines, 1, F.size(lines) - ends_with_break.cast("int"))


def whitespace_tokens(text: Column) -> Column:
    """Split on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{_SPACES}]+"), 0)


def split_head_tail(tokens: Column) -> tuple[Column, Column]:
    """Return the first token, and the remaining tokens joined by single spaces."""
    return F.get(tokens, 0), F.array_join(F.slice(tokens, 2, F.array_size(tokens)), " ")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{_SPACES}]+", " "))


def strip_footnote_marks(text: Column) -> Column:
    """Remove bracketed footnote marks such as ``[8]``."""
    return F.regexp_replace(text, _FOOTNOTE_MARK, "")


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each decomposable Latin, Greek or Cyrillic letter to its base letter."""
    letters = filter(
        str.isalpha, map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    )
    decomposed = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    return {letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1}


def strip_accents(text: Column) -> Column:
    """Replace accented letters with their base letters and drop combining marks."""
    accent_map = _build_accent_map()
    translated = F.translate(text, "".join(accent_map), "".join(accent_map.values()))
    return F.regexp_replace(translated, r"\p{Mn}", "")


def tolerant_name(name: Column) -> Column:
    """Normalize a name into a join key that ignores footnote marks, accents, spacing and case."""
    return F.upper(collapse_spaces(strip_accents(strip_footnote_marks(name))))


def digits_to_long(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long. Returns null for any other input."""
    return F.when(full_match(text, "[0-9]{1,18}"), text.try_cast("long"))


def spaced_number(text: Column) -> Column:
    """Parse a count formatted like ``3 220 104``, ``3.220.104`` or ``495 630[4]``."""
    return digits_to_long(F.regexp_replace(text, f"{_FOOTNOTE_MARK}|[.{_SPACES}]", ""))

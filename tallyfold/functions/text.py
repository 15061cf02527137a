"""Text cell builders.

Every function takes and returns a ``Column`` and is made only of built-in Spark
expressions, so it runs inside the JVM and fuses into whole-stage code generation
(no Python runs per row).

Java regular expressions treat ``\\s`` as ASCII whitespace unless the ``(?U)`` flag is
given, and ``$`` also matches before a final line break, so the patterns below use
``(?U)`` and ``\\z`` on purpose.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode white space (space, no-break space, tabs, line breaks, ...) that are not one space already.
_WS_UNEVEN = r"(?U)\s(?:\s+|(?<! ))"
# Every character that ``\s`` means under ``(?U)``.
_WS_CHARACTERS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Whole-cell spreadsheet placeholders read as "no value".
# Matched after trimming, ignoring case:
NULL_TOKENS_ANY_CASE = ("n/a", "#n/a", "-", "$-", "#div/0!", "false", "null")
# Matched after trimming, case-sensitively:
NULL_TOKENS_EXACT = ("NA", "None", "NaN", "nan")

# Combining diacritical mark blocks removed by ascii_fold:
# U+0300-036F, U+1AB0-1AFF, U+1DC0-1DFF, U+20D0-20FF, U+FE20-FE2F.
_DIACRITIC_BLOCKS = ((0x0300, 0x036F), (0x1AB0, 0x1AFF), (0x1DC0, 0x1DFF), (0x20D0, 0x20FF), (0xFE20, 0xFE2F))
_DIACRITIC_CLASS = "[" + "".join(f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}" for lo, hi in _DIACRITIC_BLOCKS) + "]"

# Letters that count as "cased" for title-casing: upper, lower and title-case letters.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _lit(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.btrim(_lit(c), F.lit(_WS_CHARACTERS))


def single_spaced(c) -> Column:
    """Collapse every run of Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(_lit(c), _WS_UNEVEN, " "))


def squish(c) -> Column:
    """Collapse every run of Unicode white space to one space, trim, blank -> null."""
    return F.nullif(single_spaced(c), F.lit(""))


def match_key(c) -> Column:
    """Key used to match text: trimmed of Unicode white space and lower-cased."""
    return F.lower(strip_ws(c))


def sector_code(c) -> Column:
    """Sector codes are matched trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def null_tokens(c) -> Column:
    """Whole-cell placeholders (``N/A``, ``#DIV/0!``, ``NA``, ...) become null; other cells stay as they are."""
    c = _lit(c)
    t = strip_ws(c)
    is_token = F.lower(t).isin(*NULL_TOKENS_ANY_CASE) | t.isin(*NULL_TOKENS_EXACT)
    return F.when(is_token, F.lit(None).cast("string")).otherwise(c)


def strip_decimal_zero(c) -> Column:
    """Render ``12.0`` as ``12``; any other text, padded text included, is kept."""
    c = _lit(c)
    return F.when(c.endswith(".0"), F.regexp_replace(c, r"^(-?[0-9]+)\.0\z", "$1")).otherwise(c)


# Marker (a Unicode noncharacter) put before letters that must be capitalised; removed again.
_TITLE_MARK = "\ufdd0"


def title_case(c) -> Column:
    """Title-case text: a cased letter after a non-cased character (or at the start) takes its
    title-case form, every other cased letter its lower-case form; nothing else changes.

    ``initcap`` lower-cases the text and title-cases each letter that follows a space, so a
    marker and a space are first put before every cased letter that follows any other
    non-cased character, and removed afterwards.
    """
    c = _lit(c)
    # Most characters are plain letters or spaces, so those are ruled out first.
    x = F.regexp_replace(c, f"(?![a-zA-Z ])[^{_CASED}](?=[{_CASED}])", f"$0{_TITLE_MARK} ")
    return F.replace(F.initcap(x), F.lit(_TITLE_MARK + " "), F.lit(""))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Single characters that decompose canonically into one Latin letter plus combining
    diacritics, mapped to that letter; plus ``đ``/``Đ`` -> ``d``/``D``.  Generated from Unicode data."""
    src, dst = [], []

    def is_diacritic(ch: str) -> bool:
        cp = ord(ch)
        return any(lo <= cp <= hi for lo, hi in _DIACRITIC_BLOCKS)

    for cp in range(0x80, 0x3000):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) < 2:
            continue
        base, marks = nfd[0], nfd[1:]
        if all(is_diacritic(m) for m in marks) and unicodedata.name(base, "").startswith("LATIN"):
            src.append(ch)
            dst.append(base)
    # Vietnamese d with stroke has no decomposition but is folded to d.
    src += ["đ", "Đ"]
    dst += ["d", "D"]
    return "".join(src), "".join(dst)


def ascii_fold(c) -> Column:
    """Remove diacritics from Latin (and Vietnamese) text: composed letters map to their base
    letter, loose combining marks are dropped, ``đ`` -> ``d``.  Other scripts are kept."""
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(_lit(c), src, dst), _DIACRITIC_CLASS, "")

"""Facts taken from submission file names and folder paths, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import date_key, strip_ws
from ..plans.specs import SECTOR_ALIASES, SECTOR_PREFIXES


def stem(name) -> Column:
    """File name up to its first dot."""
    name = F.col(name) if isinstance(name, str) else name
    return F.substring_index(name, ".", 1)


def extension(name) -> Column:
    """Text after the last dot, lower case."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def expand_sector(code) -> Column:
    """Upper-case a sector code and expand its short form (APT, SA)."""
    out = F.upper(strip_ws(code))
    for short, full in SECTOR_ALIASES.items():
        out = F.regexp_replace(out, rf"^{short}\z", full)
    return out


def _tokens(name) -> Column:
    return F.split(stem(name), "_")


def _sector_position(name) -> Column:
    first = F.upper(F.try_element_at(_tokens(name), F.lit(1)))
    return F.when(first.isin(*SECTOR_PREFIXES), F.lit(2)).otherwise(F.lit(1))


def file_sector(name) -> Column:
    """Sector from a file name: the first token, or the second after PM/TENANT/UPDATE; expanded."""
    return expand_sector(F.try_element_at(_tokens(name), _sector_position(name)))


def file_place(name) -> Column:
    """The token after the sector."""
    return F.try_element_at(_tokens(name), _sector_position(name) + 1)


def file_date_key(name) -> Column:
    """The last token of the stem as an int ``yyyyMMdd`` when it is a valid date, else null."""
    return date_key(F.try_element_at(_tokens(name), F.lit(-1)))


def first_token(name) -> Column:
    return F.upper(F.try_element_at(_tokens(name), F.lit(1)))


def path_segment_after(path, marker: str, offset: int) -> Column:
    """Segment ``offset`` places after the segment equal to ``marker`` in a ``/`` path."""
    path = F.col(path) if isinstance(path, str) else path
    parts = F.split(path, "/")
    pos = F.array_position(parts, F.lit(marker))
    return F.when(pos > 0, F.try_element_at(parts, (pos + F.lit(offset)).cast("int")))

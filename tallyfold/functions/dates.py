"""Date and period builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _lit, squish, strip_ws

_DATE_KEY = r"^[0-9]{8}\z"
_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"
_NEWS_TIME = r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})"


def date_key_date(c) -> Column:
    """``yyyyMMdd`` text (trimmed, exactly eight digits, a real calendar date) -> date, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(_DATE_KEY), F.try_to_date(t, "yyyyMMdd"))


def date_key(c) -> Column:
    """``yyyyMMdd`` text -> the same key as int when it is a valid date, else null."""
    return F.when(date_key_date(c).isNotNull(), strip_ws(c).try_cast("int"))


def quarter_label(d) -> Column:
    """Date -> ``Qn`` (calendar quarter)."""
    d = _lit(d)
    return F.when(d.isNotNull(), F.concat(F.lit("Q"), F.quarter(d).cast("string")))


def int_key_date(c) -> Column:
    """Stored int ``yyyyMMdd`` key -> date; impossible dates (20230231) give null."""
    return date_key_date(_lit(c).cast("string"))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text, optionally followed by a space or ``T`` and a time -> date; other
    forms (``dd/MM/yyyy`` included) and impossible dates give null."""
    t = strip_ws(c)
    day = F.regexp_extract(t, _ISO_DATE, 1)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(day, "yyyy-MM-dd"))


def news_time(c) -> Column:
    """First ``dd/MM/yyyy HH:mm`` in the text as a timestamp without zone; null if none or invalid."""
    t = squish(c)
    parts = [F.regexp_extract(t, _NEWS_TIME, i).try_cast("int") for i in range(1, 6)]
    dd, mm, yyyy, hh, mi = parts
    found = t.rlike(_NEWS_TIME)
    return F.when(found, F.try_make_timestamp_ntz(yyyy, mm, dd, hh, mi, F.lit(0)))

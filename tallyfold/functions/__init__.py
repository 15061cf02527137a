"""Scalar ``Column`` builders used by every operator."""

from .dates import date_key, date_key_date, int_key_date, news_time, parse_iso_date, quarter_label
from .numbers import audit_number, audit_total, exact_sum, parse_double, parse_int, parse_int32
from .text import ascii_fold, match_key, null_tokens, sector_code, squish, strip_decimal_zero, strip_ws, title_case

__all__ = [
    "ascii_fold", "audit_number", "audit_total", "date_key", "date_key_date", "exact_sum",
    "int_key_date", "match_key", "news_time", "null_tokens", "parse_double", "parse_int",
    "parse_int32", "parse_iso_date", "quarter_label", "sector_code", "squish",
    "strip_decimal_zero", "strip_ws", "title_case",
]

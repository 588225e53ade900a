"""Scalar column functions: history order, prices, sites, percentages, display texts."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- history order
# A product's observations are ordered by recorded_at, then price_history_id,
# with a NULL recorded_at after every time.

def history_order_asc(recorded_at: ColumnOrName = "recorded_at",
                      row_id: ColumnOrName = "price_history_id") -> list[Column]:
    return [_col(recorded_at).asc_nulls_last(), _col(row_id).asc()]


def history_order_desc(recorded_at: ColumnOrName = "recorded_at",
                       row_id: ColumnOrName = "price_history_id") -> list[Column]:
    return [_col(recorded_at).desc_nulls_first(), _col(row_id).desc()]


def history_order_key(recorded_at: ColumnOrName = "recorded_at",
                      row_id: ColumnOrName = "price_history_id") -> Column:
    """A struct whose natural ordering is history order; use it with ``max_by``."""
    rt = _col(recorded_at)
    return F.struct(rt.isNull().alias("t_null"), rt.alias("t"), _col(row_id).alias("id"))


# ---------------------------------------------------------------- literals

def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive ``datetime``, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# ---------------------------------------------------------------- text helpers

def strip_unicode(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (Unicode spaces included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit mapped to its ASCII value, built from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_UNICODE_DIGITS, _ASCII_DIGITS = _decimal_digit_tables()


def ascii_digits(c: ColumnOrName) -> Column:
    """Replace decimal digits of any script (Devanagari and the rest) by ASCII digits."""
    return F.translate(_col(c), _UNICODE_DIGITS, _ASCII_DIGITS)


def price_text(c: ColumnOrName) -> Column:
    """Keep only digits (any script, as ASCII) and dots."""
    return F.regexp_replace(ascii_digits(c), r"[^0-9.]", "")


def price_text_readable(cleaned: ColumnOrName) -> Column:
    """True when the cleaned text is a number: digits with at most one dot."""
    return _col(cleaned).rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")


def to_cents(number: Column) -> Column:
    """The text of a number as DECIMAL(38,2), rounded half up; NULL above 36 whole digits."""
    return number.try_cast("decimal(38,2)")


def clean_price(c: ColumnOrName, empty_as_zero: bool = True, strict: bool = False) -> Column:
    """Read a price text as DECIMAL(38,2): keep digits and dots, round half up to cents.

    ``Rs. 1,500`` reads as 0.15 because the abbreviation's dot is kept.  Empty
    text reads as 0 (or NULL when ``empty_as_zero`` is false); text that is not
    a number (two dots, a lone dot) or has more than 36 whole digits reads as
    NULL so callers can reject it.

    With ``strict`` the first number in the text is read instead, commas as
    digit grouping: ``Rs. 1,500.00`` gives 1500.00 and ``1,000 - 2,000`` 1000.00.
    """
    if strict:
        first = F.regexp_extract(ascii_digits(c), r"([0-9][0-9,]*(\.[0-9]+)?)", 1)
        number = F.regexp_replace(first, ",", "")
        value = to_cents(number)
        if empty_as_zero:
            return F.when(number == "", F.lit(0).cast("decimal(38,2)")).otherwise(value)
        return F.when(number != "", value)
    cleaned = price_text(c)
    parsed = F.when(price_text_readable(cleaned), to_cents(cleaned))
    if empty_as_zero:
        return F.when(cleaned == "", F.lit(0).cast("decimal(38,2)")).otherwise(parsed)
    return F.when(cleaned != "", parsed)


def to_money(c: ColumnOrName) -> Column:
    """Narrow a wide decimal to DECIMAL(10,2); NULL when it does not fit."""
    return _col(c).try_cast("decimal(10,2)")


# ---------------------------------------------------------------- urls

_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def site_of(url: ColumnOrName) -> Column:
    """Short site label of a link: lower-cased host without user info, port and one leading ``www.``.

    ``https://WWW.Ex.com:80/a`` gives ``ex.com``; a link without a host gives ``''``.
    """
    authority = F.regexp_extract(F.coalesce(_col(url), F.lit("")), _AUTHORITY, 1)
    host = F.regexp_replace(authority, r"^.*@", "")
    host = F.lower(F.regexp_replace(host, r":.*$", ""))
    return F.regexp_replace(host, r"^www\.", "")


def absolute_url(href: ColumnOrName, base_url: ColumnOrName) -> Column:
    """Prefix the shop's base URL when the value starts with ``/`` (``//cdn`` included)."""
    h = _col(href)
    return F.when(h.startswith("/"), F.concat(_col(base_url), h)).otherwise(h)


# ---------------------------------------------------------------- arithmetic

def pct_one_decimal(delta: ColumnOrName, base: ColumnOrName) -> Column:
    """``delta / base * 100`` rounded half up to one decimal, as DOUBLE; NULL when base is 0.

    Decimal division keeps 13 fraction digits here, far below the smallest gap
    between a cent ratio and a rounding boundary, so the result is exact.
    """
    return F.round((_col(delta) * 100) / F.nullif(_col(base), F.lit(0)), 1).cast("double")


def abs_pct_or_zero(delta: ColumnOrName, base: ColumnOrName) -> Column:
    """Absolute percentage step, 0 when the base price is not positive."""
    b = _col(base)
    return F.when(b > 0, pct_one_decimal(F.abs(_col(delta)), b)).otherwise(F.lit(0.0))


def discount_amount(list_price: ColumnOrName, price: ColumnOrName, clamp: bool = True) -> Column:
    """List price minus price; floored at 0 unless ``clamp`` is false (Odoo keeps negatives)."""
    diff = _col(list_price) - _col(price)
    return F.greatest(F.lit(0).cast("decimal(38,2)"), diff) if clamp else diff


# ---------------------------------------------------------------- display texts

def indian_money(amount: ColumnOrName) -> Column:
    """``Rs `` and the amount with two decimals in Indian grouping: ``Rs 1,25,000.00``."""
    plain = _col(amount).cast("decimal(38,2)").cast("string")
    grouped = F.regexp_replace(plain, r"(\d)(?=(\d\d)*\d{3}(\.|$))", "$1,")
    return F.concat(F.lit("Rs "), grouped)


def iso_timestamp(ts: ColumnOrName) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when the microseconds are not zero."""
    t = _col(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(t, "SSSSSS")
    return F.when(t.isNull(), F.lit(None).cast("string")).when(
        micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def day_label(ts: ColumnOrName) -> Column:
    """Two-digit day and English month (``05 Nov``); ``-`` when the time is NULL."""
    return F.coalesce(F.date_format(_col(ts), "dd MMM"), F.lit("-"))

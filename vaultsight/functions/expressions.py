"""Ledger, calendar and exact-rounding expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property: U+0009-U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same code points as a character class that both Java regular expressions
# and RE2 (DuckDB) accept.
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Transaction types of the ledger. Deposits add to the balance; purchases and
# withdrawals take from it.
CREDIT_TYPES = ("deposit",)
DEBIT_TYPES = ("purchase", "withdrawal")
KNOWN_TYPES = CREDIT_TYPES + DEBIT_TYPES

# An open stay ends on this sentinel; any end date in its year means "open".
OPEN_END = dt.date(9999, 12, 31)
OPEN_YEAR_START = dt.date(9999, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tab, no-break space, ...).

    A character-set trim, several times cheaper than a regular expression.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def normalized_type(c: str | Column = "txn_type") -> Column:
    """Transaction type trimmed of Unicode white space and lower-cased.

    Canonical values skip the trim, which keeps the common case cheap.
    """
    col = _col(c)
    return F.when(col.isin(*KNOWN_TYPES), col).otherwise(F.lower(strip_white_space(col)))


def credit_rule_amount(type_col: str | Column = "txn_type",
                       amount_col: str | Column = "txn_amount") -> Column:
    """Signed amount where only purchases and withdrawals are negative.

    Unknown and NULL types count as credits; a NULL amount stays NULL.
    """
    amount = _col(amount_col)
    return F.when(normalized_type(type_col).isin(*DEBIT_TYPES), -amount).otherwise(amount)


def debit_rule_amount(type_col: str | Column = "txn_type",
                      amount_col: str | Column = "txn_amount") -> Column:
    """Signed amount where only deposits are positive; every other type is a debit."""
    amount = _col(amount_col)
    return F.when(normalized_type(type_col) == F.lit("deposit"), amount).otherwise(-amount)


def month_label(c: str | Column) -> Column:
    """'YYYY-MM' label of a date; it sorts like the month itself."""
    return F.date_format(_col(c), "yyyy-MM")


def month_end(c: str | Column) -> Column:
    """Last day of the month of a date."""
    return F.last_day(_col(c))


def floor_at_zero(c: str | Column) -> Column:
    """A balance floored at zero; NULL stays NULL (unlike greatest)."""
    col = _col(c)
    return F.when(col < 0, F.lit(0).cast("long")).otherwise(col)


def round_ratio(numerator: str | Column, denominator: str | Column, digits: int) -> Column:
    """numerator / denominator rounded half away from zero to ``digits`` decimals.

    Computed exactly in decimal integers, so a mean that lands on a rounding tie
    is never misrounded by floating point; returned as a double. NULL when the
    denominator is NULL or not positive, or the numerator is NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scale = 10 ** digits
    top = F.abs(n) * F.lit(2 * scale) + d
    bottom = d * F.lit(2)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def round_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """The same rounding written for DuckDB, for the statements that check the reports."""
    scale = 10 ** digits
    n = f"CAST(({numerator}) AS HUGEINT)"
    d = f"CAST(({denominator}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN sign({n}) * "
        f"((2 * abs({n}) * {scale} + {d}) // (2 * {d})) / CAST({scale} AS DOUBLE) END)"
    )



def normalized_type_sql(c: str = "txn_type") -> str:
    """DuckDB text of normalized_type."""
    return (
        f"lower(regexp_replace({c}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'))"
    )

"""Coercion of decoded workbook cells (``struct<kind, text>``) into typed values.

All rules are native Spark SQL expressions, so cleaning stays inside whole-stage
codegen. Each rule is written once as SQL text over a cell expression (``*_sql``) and
exposed as a Column; building the 49 field expressions as text keeps planning cheap.
A cell is null when the workbook cell was empty. ``kind`` is text, number, boolean,
date or error; ``text`` is the cell's text as the workbook holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.config import CHANNEL_ERROR_TEXT, CHANNEL_UNKNOWN, TIER_LABELS
from closebook.schemas import AMOUNT_TYPE

# Characters Python's str.strip() treats as whitespace (Unicode White_Space and the
# ASCII separators).
_WS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
       "\u2028\u2029\u202f\u205f\u3000")


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(text: str) -> str:
    """Trimmed text. A regular expression would take several times as long, for 49 cells a row."""
    return f"btrim({text}, {sql_string(_WS)})"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    return F.btrim(text, F.lit(_WS))


#: A finite decimal number of any size, with or without an exponent.
DECIMAL_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def truthy_sql(c: str) -> str:
    """False for an empty cell, empty text, a numeric zero or a boolean false."""
    return (
        f"coalesce({c} IS NOT NULL AND {c}.text IS NOT NULL AND {c}.text <> ''"
        f" AND NOT coalesce({c}.kind = 'number' AND try_cast({c}.text AS DOUBLE) = 0, false)"
        f" AND NOT coalesce({c}.kind = 'boolean' AND lower({strip_sql(c + '.text')}) IN ('false', '0'), false),"
        f" false)"
    )


def clean_text_sql(c: str) -> str:
    """Text of a truthy cell stripped of outer Unicode whitespace, else null.

    Whitespace-only text becomes ``""`` (it is truthy before stripping).
    """
    return f"CASE WHEN {truthy_sql(c)} THEN {strip_sql(c + '.text')} END"


def amount_sql(c: str) -> str:
    """A finite decimal number read from the cell's text, else 0.

    Outer whitespace is allowed and an exponent is accepted. Boolean cells read as 1/0.
    Thousands separators, currency signs, ``nan``, ``inf`` and error text give 0.
    """
    stripped = strip_sql(c + ".text")
    return (
        f"coalesce(CASE WHEN {c}.kind = 'boolean'"
        f" THEN CAST(CASE WHEN lower({stripped}) IN ('true', '1') THEN 1 ELSE 0 END AS {AMOUNT_TYPE})"
        f" ELSE try_cast({stripped} AS {AMOUNT_TYPE}) END, CAST(0 AS {AMOUNT_TYPE}))"
    )


def unreadable_amount_sql(c: str) -> str:
    """A non-empty cell whose text is not a finite decimal number (booleans excepted)."""
    return (
        f"coalesce({c} IS NOT NULL AND {c}.text IS NOT NULL AND {c}.text <> '' AND {c}.kind <> 'boolean'"
        f" AND NOT {strip_sql(c + '.text')} RLIKE {sql_string(DECIMAL_NUMBER)}, false)"
    )


def day_sql(c: str) -> str:
    """Date of a cell: the first ten characters as ``yyyy-m-d`` or ``m/d/yyyy``.

    Date cells carry ISO text, possibly with a time. Number cells (serials) and
    booleans give null, as do partial dates such as ``12/31`` and impossible days.
    """
    head = f"substring({c}.text, 1, 10)"
    return (
        f"CASE WHEN {c}.kind IN ('number', 'boolean') THEN CAST(NULL AS DATE)"
        f" ELSE coalesce(try_to_date({head}, 'yyyy-M-d'), try_to_date({head}, 'M/d/yyyy')) END"
    )


def unreadable_day_sql(c: str) -> str:
    """A non-empty date cell the date rule cannot read."""
    return f"coalesce({c} IS NOT NULL AND {c}.text <> '' AND ({day_sql(c)}) IS NULL, false)"


def tier_sql(text: str) -> str:
    """Workbook tier labels: Enterprise to Tier 1/2, Non-Enterprise to Tier 3, empty to null."""
    pairs = ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in TIER_LABELS.items())
    t = f"nullif({text}, '')"
    return f"coalesce(try_element_at(map({pairs}), {t}), {t})"


def channel_sql(text: str) -> str:
    """The error text ``#N/A`` in the channel column means the channel is unknown."""
    return (f"CASE WHEN {text} = {sql_string(CHANNEL_ERROR_TEXT)} THEN {sql_string(CHANNEL_UNKNOWN)}"
            f" ELSE {text} END")


def blank_row_sql(cells: str) -> str:
    """Every cell of the row is empty, ``""``, a numeric zero or false."""
    return f"NOT exists({cells}, x -> {truthy_sql('x')})"


# Column forms of the rules, for a cell named by a column or SQL expression.

def is_truthy(cell: str) -> Column:
    return F.expr(truthy_sql(cell))


def clean_text(cell: str) -> Column:
    return F.expr(clean_text_sql(cell))


def to_amount(cell: str) -> Column:
    return F.expr(amount_sql(cell))


def is_unreadable_amount(cell: str) -> Column:
    return F.expr(unreadable_amount_sql(cell))


def to_day(cell: str) -> Column:
    return F.expr(day_sql(cell))


def is_unreadable_day(cell: str) -> Column:
    return F.expr(unreadable_day_sql(cell))


def normalize_tier(text: str) -> Column:
    return F.expr(tier_sql(text))


def clean_channel(text: str) -> Column:
    return F.expr(channel_sql(text))

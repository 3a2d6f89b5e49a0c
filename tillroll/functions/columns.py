"""Column expressions used across the ticket operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The item name the ticket export writes for a junk basket line.
JUNK_ITEM_NAME = "None"

# Product names: these characters are deleted ...
NAME_DELETED_CHARS = "[]()"
# ... and each comma becomes a period (so "WATER 1,5L" and "WATER 1.5L" agree).
NAME_COMMA = ","
NAME_COMMA_REPLACEMENT = "."

_ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DIGITS_PATTERN = r"^[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_hash(client: Column | str) -> Column:
    """Fold a 64-bit client id into 32 bits: low half of ``v XOR (v >>> 32)``.

    This is the user id of the saved interaction layout; distinct clients can collide.
    """
    v = col_of(client)
    folded = v.bitwiseXOR(F.shiftrightunsigned(v, 32))
    # Keep the low 32 bits, sign-extended, so the cast to int never overflows.
    return F.shiftright(F.shiftleft(folded, 32), 32).cast("int")


def strict_day(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text read as a real calendar date, else null."""
    t = col_of(text)
    return F.when(t.rlike(_ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def ticket_day(date: Column | str) -> Column:
    """The calendar day as written in a ticket timestamp (first 10 characters).

    No time-zone conversion: ``2016-03-01T23:30:00.000-0500`` is 2016-03-01.
    Null, short or impossible dates (``2015-02-29``) give null.
    """
    return strict_day(F.substring(col_of(date), 1, 10))


def normalize_product_name(name: Column | str) -> Column:
    """Product identity of an item name: brackets and parentheses deleted, commas to periods."""
    return F.translate(col_of(name), NAME_COMMA + NAME_DELETED_CHARS, NAME_COMMA_REPLACEMENT)


def parse_client_text(text: Column | str) -> Column:
    """A typed client id: the text without surrounding spaces, when it is only ASCII digits."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(_DIGITS_PATTERN), t.try_cast("bigint"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int, precision: int = 38) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals, exactly.

    Both sides must be decimals with at most two fractional digits (money).  They
    are turned into whole cents and rounded by exact integer arithmetic, so no
    intermediate rounding of the quotient can move a result across a half.
    Null when the denominator is zero or null.
    """
    n = (numerator * 100).cast("decimal(38,0)")
    d = F.when(denominator != 0, (denominator * 100).cast("decimal(38,0)"))
    two_d = (F.abs(d) * 2).cast("decimal(38,0)")
    scaled = (F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)).cast("decimal(38,0)")
    whole = ((scaled - F.pmod(scaled, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")

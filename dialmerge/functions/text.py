"""Text cleaning expressions.

Python's ``str.strip()`` and ``\\s`` treat the information separators
U+001C..U+001F as whitespace while Java's Unicode ``\\s`` does not, so every
pattern below adds that range explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_CLASS = r"[\s\x{1c}-\x{1f}]"
# the same characters one by one; trimming by them takes far less time than a pattern does
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
ANY_WS_RUN = r"(?U)" + WS_CLASS + r"+"
NON_DIGITS = r"(?U)\D+"
BOM = "\ufeff"
NBSP = "\u00a0"


def edge_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(c, F.lit(WS_CHARS))


def clean_text(c: Column) -> Column:
    """Trim Unicode edge whitespace; an empty result becomes NULL."""
    return F.nullif(edge_trim(c), F.lit(""))


def collapse_ws(c: Column) -> Column:
    """Turn every run of Unicode whitespace into one space."""
    return F.regexp_replace(c, ANY_WS_RUN, " ")


def digits_only(c: Column) -> Column:
    """Keep the Unicode decimal digits of a value; NULL when none remain."""
    return F.nullif(F.regexp_replace(c, NON_DIGITS, ""), F.lit(""))


def has_digit(c: Column) -> Column:
    return c.rlike(r"(?U)\d")


def clean_header_name(c: Column) -> Column:
    """Header cell to field name: drop BOMs, NBSP to space, trim, lower-case."""
    no_bom = F.regexp_replace(c, BOM, "")
    return F.lower(edge_trim(F.regexp_replace(no_bom, NBSP, " ")))


def is_blank(c: Column) -> Column:
    """True when a present value is empty or whitespace only."""
    return edge_trim(c) == F.lit("")

"""Text clean-up for statement descriptions and rule patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: ASCII tab to carriage return,
# space, next line, no-break space, ogham space, the en/em space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and the
# ideographic space. Written as a regex class that both Java and RE2 understand.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters one by one, for trimming, which only looks at the ends of a text.
_WHITESPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

_ONLY_WHITESPACE = rf"^{WHITESPACE_CLASS}*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner spacing stays.

    Spark's ``trim`` by itself only removes the space character, while bank exports also carry
    tabs, newlines and no-break spaces around the text.
    """
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def normalize_description(c: Column | str) -> Column:
    """Strip outer white space and upper-case with full Unicode case mapping.

    ``upper`` follows Java's full mapping, so ``ß`` becomes ``SS``. Null stays null.
    """
    return F.upper(strip_outer_whitespace(c))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text. Never null itself."""
    c = _col(c)
    return c.isNull() | c.rlike(_ONLY_WHITESPACE)

"""Text cleaning for keys and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a key: the Unicode White_Space set
# (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space) plus the information separators U+001C .. U+001F.
# Zero-width space (U+200B) is deliberately not in the set.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; case, inner spaces and zeros stay.

    A null stays null and an all-white-space value becomes the empty string.
    ``btrim`` with an explicit character set is used because ``trim`` only
    removes ASCII spaces.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITE_SPACE))


def tax_number(c: Column | str) -> Column:
    """Tax number typed free-form (``PT 123 456 789``, ``pt-123456789``...).

    Every character other than an ASCII digit is removed; the result is a
    ``bigint`` when exactly nine digits remain, else null.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(F.length(digits) == 9, digits.cast("bigint"))

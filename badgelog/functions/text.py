"""Text handling: trimming, blanks and search patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the admin forms strip from both ends of an id or a name: ASCII
# white space (including vertical tab), every Unicode space, line and
# paragraph separator, and the byte-order mark.  ``F.trim`` only strips spaces.
WHITE_SPACE = r"[\s\x{0B}\x{85}\p{Z}\x{FEFF}]"
_TRIM = rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z"


def clean(c: Column | str) -> Column:
    """Trim Unicode white space at both ends; case is kept and NULL stays NULL."""
    text = F.col(c) if isinstance(c, str) else c
    # Most texts begin and end with a visible ASCII character, and need no search for white space.
    visible = lambda at: F.substring(text, at, 1).between("!", "~")
    return F.when(visible(1) & visible(-1), text).otherwise(F.regexp_replace(text, _TRIM, ""))


def blank(c: Column | str) -> Column:
    """True when the value is NULL or the empty string (never NULL itself)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column | str) -> Column:
    return ~blank(c)


def like_pattern(term: str | None) -> str | None:
    """Turn a free-text search term into a LIKE pattern, or None for no filter.

    The term is trimmed and wrapped in ``%``.  ``%`` and ``_`` inside it stay
    wildcards and a backslash makes the next character literal, also the closing
    ``%``.  An empty term disables the search, while a blank one becomes ``%%``.
    """
    if term is None or term == "":
        return None
    inner = f"%{term.strip()}%"
    out = []
    i = 0
    while i < len(inner):
        ch = inner[i]
        if ch == "\\":
            ch = inner[i + 1]
            out.append("\\" + ch if ch in "%_\\" else ch)
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out)


#: Letters whose full lower case is another one than their simple lower case.
_SIMPLE_LOWER = {"\u0130": "i", "\u03a3": "\u03c3"}


def ilike_any(cols: list[Column | str], pattern: str) -> Column:
    """Case-insensitive LIKE on each column separately, OR-ed together.

    Both sides are lower-cased with simple Unicode lower-casing, so the match
    does not depend on a collation.  NULL columns never match.
    """
    pat = pattern.translate(str.maketrans(_SIMPLE_LOWER)).lower()
    simple = lambda c: F.lower(F.translate(c, "".join(_SIMPLE_LOWER), "".join(_SIMPLE_LOWER.values())))
    out = None
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        m = F.coalesce(simple(c).like(pat), F.lit(False))
        out = m if out is None else (out | m)
    return out


def default(c: Column | str, value: str, empty_is_null: bool = False) -> Column:
    """Replace NULL (and, when asked, the empty string) with a default value.

    Database defaults only replace NULL; the service's own defaults, such as
    the desk name of a manual punch, also replace "".
    """
    c = F.col(c) if isinstance(c, str) else c
    if empty_is_null:
        c = F.nullif(c, F.lit(""))
    return F.coalesce(c, F.lit(value))

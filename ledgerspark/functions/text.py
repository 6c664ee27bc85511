"""Text clean-up shared by the message rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import WS

#: Characters removed from both ends of a text: ASCII whitespace, the separators 0x1C-0x1F and the
#: Unicode spaces, the set Python's ``str.strip`` removes.
STRIP_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def strip_text(col: Column) -> Column:
    """Leading and trailing whitespace removed (any Unicode space, tab, newline); NULL becomes ``''``."""
    return F.btrim(F.coalesce(col, F.lit("")), F.lit(STRIP_CHARS))


def strip_or_null(col: Column) -> Column:
    """As ``strip_text`` but NULL stays NULL."""
    return F.btrim(col, F.lit(STRIP_CHARS))


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """A group of the first match of ``pattern``; NULL without a match.

    ``nullif(regexp_extract(...), '')`` searches the text twice. Here the rest of the text belongs to the match, so
    that the search ends with the first one.
    """
    return F.try_element_at(F.regexp_extract_all(text, F.lit(f"({pattern})(?s:.*)"), group + 1), F.lit(1))


def non_empty(col: Column) -> Column:
    """``col``, or NULL where it is empty; unlike ``nullif`` it evaluates ``col`` once."""
    return first_match(col, "(?s:.+)")




def collapse_spaces(col: Column) -> Column:
    """Every whitespace run replaced by one space."""
    return F.regexp_replace(col, WS + "+", " ")


def title_words(col: Column) -> Column:
    """Title case as Python's ``str.title`` gives it for ASCII names.

    Each run of letters gets an upper-case first letter and lower-case rest, so ``h&m store``
    becomes ``H&M Store`` and ``o'brien`` becomes ``O'Brien`` (``initcap`` alone would give ``H&m``,
    as it only starts words after spaces). Original spaces are set aside as U+0001, a space is put
    after every non-letter so that each letter run starts a word for ``initcap``, and both steps
    are undone afterwards. Built-in functions only, so the projection keeps whole-stage codegen.
    """
    protected = F.replace(col, F.lit(" "), F.lit("\u0001"))
    spaced = F.regexp_replace(protected, "([^A-Za-z])", "$1 ")
    cased = F.replace(F.initcap(spaced), F.lit(" "), F.lit(""))
    return F.replace(cased, F.lit("\u0001"), F.lit(" "))

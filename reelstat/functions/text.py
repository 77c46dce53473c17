"""Title and genre text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind (tabs, no-break spaces,
# carriage returns ...).  ``trim`` only strips the ASCII space.
EDGE_SPACE = r"(?U)^\s+|\s+$"

# A title is "<name> (<year text>)", the year text made of digits, spaces and
# hyphens, e.g. "Heat (1995)", "Decalogue (1988-1989)", "Show (2007-)".
TITLE_WITH_YEAR = r"^(.*) \(([0-9 \-]*)\)$"


def trim_unicode(col: Column) -> Column:
    """Strip surrounding Unicode white space."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def split_title(trimmed: Column) -> tuple[Column, Column]:
    """Split a trimmed title into (name, release year).

    When the title ends in a parenthesised year text, the name is what comes
    before it and the year is the integer before the first hyphen of that text
    (a range "1990-1994" gives 1990); an empty or non-numeric text gives a
    null year.  Titles without that ending are kept whole with a null year.
    """
    matched = trimmed.rlike(TITLE_WITH_YEAR)
    name = F.when(matched, F.regexp_extract(trimmed, TITLE_WITH_YEAR, 1)).otherwise(trimmed)
    year_text = F.when(matched, F.regexp_extract(trimmed, TITLE_WITH_YEAR, 2))
    year = F.split_part(year_text, F.lit("-"), F.lit(1)).try_cast("int")
    return name, year


def tag_list(genres: Column) -> Column:
    """Pipe-separated genres as a list of tags.

    Pieces are trimmed, empty pieces dropped, case kept and repeats removed
    in order of first appearance; null or empty genres give an empty list.
    """
    pieces = F.transform(F.split(genres, r"\|"), trim_unicode)
    tags = F.array_distinct(F.filter(pieces, lambda t: t != F.lit("")))
    return F.coalesce(tags, F.array().cast("array<string>"))

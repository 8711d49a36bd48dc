"""Text normalisation expressions (JVM-side, no Python workers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, including the ASCII separators U+001C..U+001F.
_SPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"
# Most values are clean already; telling so costs a fraction of cleaning them.
_SQUISHED = r"\A[!-~]+(?: [!-~]+)*\z"
_TITLED = r"\A[A-Z][a-z]*(?: [A-Z][a-z]*)*\z"


def squish(col: Column | str) -> Column:
    """Collapse runs of white space to one space and trim; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_SQUISHED), c).otherwise(F.trim(F.regexp_replace(c, _SPACE_RUN, " ")))


def title_case(col: Column | str) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case the rest.

    ``initcap`` alone only breaks words at spaces (``o'brien`` -> ``O'brien``); splitting
    before every letter that follows a non-letter gives ``O'Brien`` and ``2Nd``.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}])(?=\p{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def clean_title(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_TITLED), c).otherwise(title_case(squish(c)))


def clean_upper(col: Column | str) -> Column:
    return F.upper(squish(col))


def normalize_header(col: Column | str) -> Column:
    """Header-name form used for alias matching: lower case, ``_ / -`` as blanks, squished."""
    c = F.col(col) if isinstance(col, str) else col
    return squish(F.translate(F.lower(c), "_/-", "   "))


def normalize_header_py(name: str) -> str:
    """Python twin of :func:`normalize_header` for alias lists known on the driver."""
    return " ".join(str(name).lower().replace("_", " ").replace("/", " ").replace("-", " ").split())

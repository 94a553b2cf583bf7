"""Text cleaning: missing-value tokens, the sentinel fill and title case."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from routewatch.config import MISSING_TOKENS, NOT_PROVIDED
from routewatch.functions._col import as_col

# A non-letter followed by a letter, and the same pair with an inserted space.
_RUN_START = r"(\P{L})(\p{L})"
_INSERTED_SPACE = r"(\P{L}) (\p{L})"


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the text is null or exactly one of the missing-value tokens."""
    c = as_col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def fill_missing(c: Column | str, value: str = NOT_PROVIDED) -> Column:
    """The text itself, or ``value`` when it is missing."""
    return F.coalesce(null_if_missing(c), F.lit(value))


def title_case(c: Column | str) -> Column:
    """Uppercase each letter that starts the text or follows a non-letter; lowercase the rest.

    Spark's ``initcap`` only restarts a capital after a space.  A space is
    inserted between every non-letter and the letter after it, ``initcap``
    capitalises each such run, and the inserted spaces are removed again: a
    space between a non-letter and a letter can only be an inserted one.
    Matches never overlap, since each ends with a letter and the next one
    starts with a non-letter.  Accents are kept, nothing is trimmed and
    no Unicode normalisation is applied, so a combining accent (a non-letter)
    restarts the capital after it.
    """
    c = as_col(c)
    spaced = F.regexp_replace(c, _RUN_START, "$1 $2")
    return F.regexp_replace(F.initcap(spaced), _INSERTED_SPACE, "$1$2")

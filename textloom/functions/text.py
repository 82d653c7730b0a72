"""Column rules for labelled posts: words, labels, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, newline and carriage return.
WORD_PATTERN = r"[^ \t\n\r]+"
# Runs of those separators.
SEPARATOR_PATTERN = r"[ \t\n\r]+"

# The post date text looks like 'Mon Apr 06 22:19:45 PDT 2026'.
POST_DATE_PATTERN = r"^[A-Z][a-z]{2} ([A-Z][a-z]{2}) ([0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{3,4} ([0-9]{4})$"

# Stored sentiment values that the source accepts: negative, neutral, positive.
VALID_SENTIMENTS = (0, 2, 4)


def words(text: Column) -> Column:
    """Array of the words of a text; a null text has none.

    Splitting on separator runs and dropping the empty ends is the same as
    extracting every maximal word, and cheaper.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_PATTERN), "")


def binarize_label(target: Column, threshold: int = 2) -> Column:
    """1 where ``target > threshold``, else 0; null stays null."""
    return F.when(target.isNull(), F.lit(None).cast("int")).otherwise((target > threshold).cast("int"))


def post_day(date_text: Column) -> Column:
    """Calendar date written in a post's date text, with no time-zone shift.

    Texts that are not of the form 'Www Mmm DD HH:MM:SS ZZZ YYYY' give null.
    """
    ok = date_text.rlike(POST_DATE_PATTERN)
    mon = F.regexp_extract(date_text, POST_DATE_PATTERN, 1)
    day = F.regexp_extract(date_text, POST_DATE_PATTERN, 2)
    year = F.regexp_extract(date_text, POST_DATE_PATTERN, 3)
    parsed = F.try_to_timestamp(F.concat_ws(" ", year, mon, day), F.lit("yyyy MMM dd"))
    return F.when(ok, F.to_date(parsed))

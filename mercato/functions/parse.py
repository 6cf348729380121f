"""Strict text-to-type conversion for staged exports.

Staged funnel exports arrive as text. These expressions cast them with the
rules the typed tables declare, independently of the session's ANSI setting:
a value that cannot be parsed stops the job with an error instead of turning
silently into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased spellings accepted as booleans; anything else becomes NULL.
TRUE_WORDS = ("true", "yes", "1")
FALSE_WORDS = ("false", "no", "0")

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"


def strict_cast(c: Column, to_type: str, what: str) -> Column:
    """Cast ``c`` to ``to_type``; NULL stays NULL, a non-NULL value that does
    not parse raises an error naming ``what``."""
    parsed = c.try_cast(to_type)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {what} as {to_type}: "), c)),
    ).otherwise(parsed).cast(to_type)


def strict_date(c: Column, what: str) -> Column:
    """Text ``YYYY-MM-DD``, optionally followed by a valid time, to its date part; other text raises an error."""
    written = F.when(c.rlike(DATE_TEXT) & c.try_cast("timestamp_ntz").isNotNull(), c)
    failed = F.raise_error(F.concat(F.lit(f"cannot parse {what} as a date: "), c))
    return F.when(c.isNotNull() & written.isNull(), failed).otherwise(written.try_cast("date")).cast("date")


def strict_decimal(c: Column, to_type: str, what: str) -> Column:
    """Text to a decimal; the empty string counts as NULL."""
    return strict_cast(F.nullif(c, F.lit("")), to_type, what)


def word_boolean(c: Column) -> Column:
    """Lower-cased ``true/yes/1`` to true, ``false/no/0`` to false, else NULL.

    No trimming: ``' yes '`` is not a recognised spelling, nor are ``t`` or ``y``.
    """
    low = F.lower(c)
    return (
        F.when(low.isin(*TRUE_WORDS), F.lit(True))
        .when(low.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )

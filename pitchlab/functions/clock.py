"""Match clock arithmetic.

The match clock arrives as text ``HH:MM:SS`` with an optional fraction. All
arithmetic is done on ``clock_us``, microseconds since ``00:00:00`` as a
bigint, which needs no date, no time zone and no TIME type. The second half
restarts at 45 minutes and runs past the hour, so the hour field matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE

# A valid clock after surrounding blanks are removed: hour 00-23, minute and
# second 00-59, and optionally '.' with one to six fraction digits.
VALID_CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same rule with surrounding white space allowed; group 1 is the clock.
_PADDED_CLOCK_PATTERN = r"^\s*(" + VALID_CLOCK_PATTERN[1:-1] + r")\s*$"


def strip_blanks(c) -> Column:
    """Remove white space at both ends of a text value."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _clock_core(c) -> Column:
    """The clock without surrounding blanks; '' when the text is not a valid
    clock. One regular expression validates and trims at once."""
    return F.regexp_extract(_col(c), _PADDED_CLOCK_PATTERN, 1)


def is_valid_clock(c) -> Column:
    """True when the text is a valid clock, false when not, NULL for NULL."""
    return _clock_core(c) != ""


def parse_clock(c) -> Column:
    """Clock text to ``clock_us``; NULL for NULL or invalid text.

    The fraction is right-padded to microseconds, so ``.3`` is 300000.
    """
    t = _clock_core(c)
    hours = F.substring(t, 1, 2).try_cast("bigint")
    minutes = F.substring(t, 4, 2).try_cast("bigint")
    seconds = F.substring(t, 7, 2).try_cast("bigint")
    fraction = F.when(
        F.length(t) > 9, F.rpad(F.substring(t, 10, 6), 6, "0").try_cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))
    total = (
        hours * F.lit(US_PER_HOUR)
        + minutes * F.lit(US_PER_MINUTE)
        + seconds * F.lit(US_PER_SECOND)
        + fraction
    )
    return F.when(t != "", total).cast("bigint")


def clock_parts(clock_us) -> dict[str, Column]:
    """Hour, minute within the hour, second and sub-second microseconds.

    Integer division and remainder only, so no session setting can change them.
    """
    us = _col(clock_us)
    return {
        "game_hour": F.floor(us / F.lit(US_PER_HOUR)).cast("bigint"),
        "game_minutes": (F.floor(us / F.lit(US_PER_MINUTE)) % F.lit(60)).cast("bigint"),
        "game_seconds": (F.floor(us / F.lit(US_PER_SECOND)) % F.lit(60)).cast("bigint"),
        "game_microseconds": (us % F.lit(US_PER_SECOND)).cast("bigint"),
    }


def format_clock(clock_us) -> Column:
    """Render ``HH:MM:SS`` plus the fraction without trailing zeros.

    ``62_300_000`` gives ``00:01:02.3`` and ``10_000_000`` gives ``00:00:10``.
    NULL stays NULL.
    """
    us = _col(clock_us)
    parts = clock_parts(us)
    base = F.format_string(
        "%02d:%02d:%02d", parts["game_hour"], parts["game_minutes"], parts["game_seconds"]
    )
    frac = parts["game_microseconds"]
    digits = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(us.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(frac > 0, F.concat(base, F.lit("."), digits)).otherwise(base)
    )


def whole_seconds(clock_us) -> Column:
    """Clock truncated to whole seconds, as a bigint count of seconds."""
    return F.floor(_col(clock_us) / F.lit(US_PER_SECOND)).cast("bigint")

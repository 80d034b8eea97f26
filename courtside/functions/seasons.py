"""Season labels and phase names as column expressions.

A season runs from July of its start year to June of its end year and is
written ``YYYY-YY``: start year, a hyphen, the end year's last two digits.
Labels of that form sort chronologically as strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three phase spellings that the feeds mean, in their canonical form.
SEASON_TYPES = ("Regular Season", "Playoffs", "Pre Season")
REGULAR_SEASON = "Regular Season"

# The last season covered by the data; open-ended leagues run through it.
LAST_SEASON = "2024-25"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_from_end_year(end_year: Column | str) -> Column:
    """2000 -> ``1999-00``."""
    y = _col(end_year).cast("int")
    return F.format_string("%d-%02d", y - 1, F.pmod(y, F.lit(100)))


def season_from_start_year(start_year: Column | str) -> Column:
    """1999 -> ``1999-00``."""
    y = _col(start_year).cast("int")
    return F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100)))


def utc_date(ts: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def season_of_date(ts: Column | str) -> Column:
    """July to December of year y is y-(y+1); January to June is (y-1)-y, by the date in UTC."""
    t = utc_date(ts)
    start = F.when(F.month(t) >= 7, F.year(t)).otherwise(F.year(t) - 1)
    return season_from_start_year(start)


def season_start_year(label: Column | str) -> Column:
    return F.substring(_col(label), 1, 4).cast("int")


def season_end_year(label: Column | str) -> Column:
    """``1999-00`` -> 2000."""
    return season_start_year(label) + 1


def filled_season(season: Column | str, game_date: Column | str) -> Column:
    """The given season, or the label of the game date when it is missing."""
    return F.coalesce(_col(season), season_of_date(game_date))


def canonical_season_type(c: Column | str) -> Column:
    """Trim, match the known phases ignoring case, write them in their spelling."""
    trimmed = F.trim(_col(c))
    low = F.lower(trimmed)
    out = trimmed
    for name in reversed(SEASON_TYPES):
        out = F.when(low == name.lower(), F.lit(name)).otherwise(out)
    return out


def is_regular_season(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c))) == REGULAR_SEASON.lower()


def file_stem(path: Column | str) -> Column:
    """The last path segment without its last extension: ``raw/1/teams/1999-00.csv`` -> ``1999-00``."""
    base = F.substring_index(_col(path), "/", -1)
    return F.regexp_replace(base, r"\.[^.]*$", "")

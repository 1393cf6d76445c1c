"""Scalar column helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four shop behaviours, in funnel order: view, favourite, add to cart, purchase.
BEHAVIORS = ("pv", "fav", "cart", "buy")

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Rejects nan, inf, hex and type suffixes such as 1d or 1f.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_POS_INF = float("inf")


def strict_double(col: Column | str) -> Column:
    """Parse text as a finite double; anything else (empty, abc, nan, inf, 1d) is NULL.

    Spaces around the value are ignored. Spark's own cast accepts ``NaN``, ``Infinity`` and
    suffixes such as ``1d``, so the text is validated against a decimal pattern first.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_POS_INF), value)


def written_floor(number: Column, places: int) -> Column:
    """``10 ** places`` times a decimal number given as text, rounded down to an integer.

    The digits are cut from the text, so neither a binary fraction nor a limit on the number of
    decimals moves a value across a border. Text with an exponent is read as a decimal of 20 places.
    """
    text = F.trim(number)
    plain = r"^([+-]?)([0-9]*)\.?([0-9]*)\z"
    sign, whole, fraction = (F.regexp_extract(text, plain, part) for part in (1, 2, 3))
    kept = F.concat(F.lit("0"), whole, F.rpad(F.substring(fraction, 1, places), places, "0")).try_cast("long")
    below = F.substr(fraction, F.lit(places + 1)).rlike("[1-9]").cast("long")
    return F.when(text.rlike(plain), F.when(sign == "-", -kept - below).otherwise(kept)).otherwise(
        F.floor(text.try_cast("decimal(38,20)") * 10**places))


# The last second that a timestamp can hold in every time zone.
_LAST_SECOND = 9_223_371_900_000


def epoch_to_wall_clock(epoch: Column | str, tz: str) -> Column:
    """Epoch seconds to a TIMESTAMP_NTZ wall-clock time in ``tz``, in any session time zone.

    The instant is shifted by the zone's offset at that time, and the seconds are then counted
    from the start of 1970. Seconds too far from 1970 for a timestamp (about 292,000 years) give
    NULL.
    """
    seconds = F.col(epoch) if isinstance(epoch, str) else epoch
    seconds = F.when(F.abs(seconds) <= F.lit(_LAST_SECOND), seconds)
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), tz))
    return F.timestamp_add("SECOND", shifted, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_clock_to_epoch_bounds(start: str, end: str) -> tuple[int, int]:
    """Epoch bounds that surely contain every instant whose wall clock, in any zone, lies in
    ``[start, end)``. Used as a pushed-down pre-filter before the exact wall-clock filter;
    time-zone offsets never exceed 14 hours, so a one-day margin is safe."""
    def as_epoch(text: str) -> int:
        moment = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
        return int(moment.timestamp())
    return as_epoch(start) - 86400, as_epoch(end) + 86400


def behavior_counts(col: str = "behavior") -> list[Column]:
    """``pv, fav, cart, buy`` event counts of a group, each 0 when absent. Behaviour values
    compare exactly: ``PV``, `` buy`` or an empty string match none of them."""
    return [F.count_if(F.col(col) == F.lit(name)).alias(name) for name in BEHAVIORS]


_MANTISSA = (1 << 53) - 1


def unit_hash(seed: int | Column, *cols: Column | str) -> Column:
    """A seeded value in [0, 1) computed from the row's own columns.

    It depends only on the seed and the values, never on partitioning or task order, so a
    sample or split drawn with it is the same on every run and after any repartitioning.
    The seed may also be an integer column (for example a lambda variable that numbers
    several draws at once); it hashes exactly like the same literal integer.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    hashed = F.xxhash64(seed_col, *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (hashed.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))

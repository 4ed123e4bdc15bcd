"""Time-label and time-zone expressions.

Weather labels are local wall-clock text ``YYYY-MM-DDTHH:MM`` in the city's
zone. They are parsed without a shift (so the hourly model's
``observed_ts_utc`` is, despite its name, the local wall clock), and turned
into true instants only where a zone is joined in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _probe():
    """Three hours: longer than any clock change, shorter than the gap between two."""
    return F.expr("INTERVAL '3' HOUR")


def parse_label(label: Column) -> Column:
    """Read a minute-precision label as a zoneless timestamp; bad text raises (ANSI)."""
    return F.to_timestamp_ntz(label, F.lit(LABEL_FORMAT))


def _utc_wall(wall_clock: Column, zone: Column) -> Column:
    """UTC wall clock of a zone wall clock; a repeated hour takes its earlier reading
    and a skipped hour is moved forward by the gap."""
    return F.convert_timezone(zone, F.lit("UTC"), wall_clock)


def _zone_wall(utc_wall: Column, zone: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall)


def _standard_reading(wall_clock: Column, zone: Column):
    """The earliest reading, the later candidate and whether the later one is valid.

    The later candidate reads the wall clock with the offset in force three
    hours later, which is past any clock change the label can sit in. It is a
    valid reading only if converting it back gives the same wall clock.
    """
    early = _utc_wall(wall_clock, zone)
    late = _utc_wall(wall_clock + _probe(), zone) - _probe()
    late_valid = _zone_wall(late, zone) == wall_clock
    return early, late, late_valid


def wall_seconds(wall_clock: Column) -> Column:
    """Seconds since the epoch of a zoneless wall clock read as UTC (session zone ignored)."""
    return F.unix_timestamp(wall_clock)


def _as_instant(utc_wall: Column) -> Column:
    """A zoneless UTC wall clock as a timestamp instant, whatever the session zone.

    Second precision, which is finer than the minute-precision labels.
    """
    return F.timestamp_seconds(wall_seconds(utc_wall))


def _chosen_utc_wall(wall_clock: Column, zone: Column) -> Column:
    early, late, late_valid = _standard_reading(wall_clock, zone)
    return F.when(late_valid & (late > early), late).otherwise(early)


def standard_offset_seconds(wall_clock: Column, zone: Column) -> Column:
    """Offset from UTC, in seconds, with which :func:`wall_clock_to_instant` reads ``wall_clock``."""
    return wall_seconds(wall_clock) - wall_seconds(_chosen_utc_wall(wall_clock, zone))


def day_edge_offsets(date: Column, zone: Column) -> tuple[Column, Column]:
    """Offsets at the first minute of a local date and of the next; equal unless the clocks change that day."""
    return (standard_offset_seconds(date.cast("timestamp_ntz"), zone).alias("offset_start"),
            standard_offset_seconds(F.date_add(date, 1).cast("timestamp_ntz"), zone).alias("offset_end"))


def instant_from_offset(wall_clock: Column, offset_seconds: Column) -> Column:
    """The instant of a wall clock whose zone offset is already known."""
    return F.timestamp_seconds(wall_seconds(wall_clock) - offset_seconds)


def wall_clock_to_instant(wall_clock: Column, zone: Column) -> Column:
    """The instant at which the clock in ``zone`` reads ``wall_clock``.

    A wall clock that occurs twice (clock set back) or never (clock set
    forward) is read with the zone's standard-time offset: the later reading
    of a repeated hour, and the pre-change offset for a skipped hour.
    """
    return _as_instant(_chosen_utc_wall(wall_clock, zone))


def clock_change_kind(wall_clock: Column, zone: Column) -> Column:
    """'repeated', 'skipped' or NULL for an ordinary wall clock in ``zone``."""
    early, late, late_valid = _standard_reading(wall_clock, zone)
    skipped = _zone_wall(early, zone) != wall_clock
    repeated = late_valid & (late != early)
    return F.when(skipped, F.lit("skipped")).when(repeated, F.lit("repeated"))

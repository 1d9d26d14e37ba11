"""Parsing and serialization of feed lines, and human-readable formatting of results.

A manifest line is ``ts,cube,n,camera1,...,cameraN`` and an arrival line is ``ts,camera``. There is
no header, quoting or trimming.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_replace,
    size,
    split,
    translate,
    try_to_timestamp,
    unix_millis,
    when,
    year,
)

from rollcall.functions.times import to_utc_date, format_utc

# Line format: comma-separated fields, and UTC timestamps with no separator between date and time.
SEPARATOR = ","
TIME_FORMAT = "yyyy-MM-ddHH:mm:ss"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"
# Matches leading timestamps from other systems: optional padding, space or T separator, Z suffix.
LENIENT_TIME_PATTERN = (
    r"\A *([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]?([0-9]{2}:[0-9]{2}:[0-9]{2})Z? *(?=,)"
)
ALTERNATE_SEPARATOR = ";"
RESERVED_CHARACTERS = r"[,\r\n]"
# Written after the count of an empty camera list, because a manifest line needs four fields.
PLACEHOLDER = "-"


def split_line() -> Column:
    """Split ``line`` into fields, dropping trailing empty fields."""
    return split(expr(f"trim(TRAILING '{SEPARATOR}' FROM line)"), SEPARATOR)


def parse_time(field: Column) -> Column:
    """Parse a UTC timestamp, returning null unless it is valid and matches the format exactly."""
    utc_timestamp = try_to_timestamp(concat(field, lit("Z")), lit(TIME_FORMAT + "X"))
    return when(field.rlike(TIME_PATTERN), utc_timestamp)


def parse_count(field: Column) -> Column:
    """Parse a 32-bit integer, returning null if invalid. Unlike a cast, this rejects whitespace."""
    return when(field.rlike(COUNT_PATTERN), field.try_cast("int"))


def repair_line() -> Column:
    """Normalize the timestamp in ``line``, and its separator if it lacks the standard one."""
    line = col("line")
    comma_separated = when(line.contains(SEPARATOR), line).otherwise(
        translate(line, ALTERNATE_SEPARATOR, SEPARATOR)
    )
    return regexp_replace(comma_separated, LENIENT_TIME_PATTERN, "$1$2")


def serialize_manifest() -> Column:
    """Serialize a cleaned manifest to a line, or null if it would not round-trip."""
    count = size("cameras")
    camera_fields = when(count > 0, col("cameras")).otherwise(array(lit(PLACEHOLDER)))
    return _serialize_line(
        concat(array("cube_id", count.cast("string")), camera_fields)
    )


def serialize_arrival() -> Column:
    """Serialize a cleaned arrival to a line, or null if it would not round-trip."""
    return _serialize_line(array("camera_id"))


def _serialize_line(fields: Column) -> Column:
    is_serializable = (
        year(to_utc_date("ts")).between(0, 9999)
        & ~array_join(fields, "").rlike(RESERVED_CHARACTERS)
        & (element_at(fields, -1) != "")
    )
    return when(is_serializable, concat_ws(SEPARATOR, format_utc("ts", ""), fields))


# Display formats for a manifest, a manifest with the camera that completed it, and a missing camera.
MANIFEST_FORMAT = "{ts=%s, cube='%s', cameraLst=[%s]}"
COMPLETION_FORMAT = "(%s,{ts=%s, cam='%s'})"
MISSING_CAMERA_FORMAT = "{ts=%s, cam='%s', cubeLst=[%s], tileExists=false}"


def format_manifest() -> Column:
    """Format a manifest as human-readable text."""
    return format_string(
        MANIFEST_FORMAT, _format_iso_time(), "cube_id", array_join("cameras", ", ")
    )


def format_completion() -> Column:
    """Format a completed manifest and the camera that completed it as human-readable text."""
    return format_string(
        COMPLETION_FORMAT, format_manifest(), _format_iso_time(), "trigger_camera_id"
    )


def format_missing_camera() -> Column:
    """Format a missing camera and the cubes it blocks as human-readable text."""
    cubes = array_join("cubes", ", ")
    return format_string(MISSING_CAMERA_FORMAT, _format_iso_time(), "camera_id", cubes)


def _format_iso_time() -> Column:
    millis = lpad(pmod(unix_millis("ts"), lit(1000)).cast("string"), 3, "0")
    return concat(format_utc("ts", "T"), lit("."), millis, lit("Z"))

"""Column expressions for manifest and arrival records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    forall,
    get,
    lit,
    lower,
    shiftleft,
    shiftrightunsigned,
    size,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from rollcall.functions.arrays import find_sorted
from rollcall.schemas import COMPLETE, EMPTY, INCOMPLETE

# Whitespace commonly found around manually entered IDs.
PADDING_CHARS = " \t\N{NO-BREAK SPACE}"
# Up to this many tiles, a linear scan is faster than a binary search.
SMALL_TILE_COUNT = 16
# Bits left for the ID hash in a long that also holds the epoch seconds.
ID_CODE_BITS = 28


def clean_camera_list(cameras: Column | str = "cameras") -> Column:
    """Remove null entries from a camera list, treating a null list as empty."""
    return coalesce(array_compact(cameras), array())


def is_from_feed(feed: str) -> Column:
    """Check whether a merged log row came from ``feed``."""
    return col("feed") == feed


def subject_id() -> Column:
    """Return a merged log row's ID: ``cube_id`` for a manifest, ``camera_id`` for an arrival."""
    return coalesce("cube_id", "camera_id")


def has_join_keys() -> Column:
    """Check whether a merged log row has non-null join keys (timestamp and ID)."""
    return col("ts").isNotNull() & subject_id().isNotNull()


def sort_prefix(id_col: str) -> Column:
    """Build a non-unique numeric sort prefix to place before ``ts`` and an ID in grouping keys.

    Spark sorts on the first key's prefix and fetches full rows only to break ties. With ``ts``
    first, all rows of an instant tie. This prefix breaks most ties while keeping those rows adjacent.
    """
    id_hash = shiftrightunsigned(xxhash64(id_col), 64 - ID_CODE_BITS)
    return shiftleft(unix_seconds("ts"), ID_CODE_BITS).bitwiseOR(id_hash)


def listed_tiles(cameras_col: str) -> Column:
    """Map each camera to its entry in ``tiles`` (sorted ascending by camera), or null if missing."""

    def lookup_tile(camera: Column) -> Column:
        position = array_position("tiles.camera_id", camera).cast("int")
        linear_lookup = when(
            size("tiles") <= SMALL_TILE_COUNT, get("tiles", position - 1)
        )
        return linear_lookup.otherwise(find_sorted("tiles", "camera_id", camera))

    return transform(cameras_col, lookup_tile)


def has_all_tiles(tiles_col: str) -> Column:
    """Check whether a :func:`listed_tiles` array is non-empty and has no missing tiles."""
    return (size(tiles_col) > 0) & forall(tiles_col, lambda tile: tile.isNotNull())


def last_tile(tiles_col: str) -> Column:
    """Return ``received_at`` and ``camera_id`` of the latest tile in a :func:`listed_tiles` array."""
    return array_max(arrays_zip(f"{tiles_col}.received_at", f"{tiles_col}.camera_id"))


def derive_status(required_count: Column, missing_count: Column) -> Column:
    """Derive a manifest's status. An empty camera list is neither complete nor incomplete."""
    return (
        when(required_count == 0, EMPTY)
        .when(missing_count == 0, COMPLETE)
        .otherwise(INCOMPLETE)
    )


def has_status(status: str) -> Column:
    """Check whether a row has the given ``status``."""
    return col("status") == status


def multiset_digest(row_hash: Column) -> Column:
    """Aggregate rows into an order-independent checksum: the row count and the sum of row hashes."""
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20)")))


def normalize_id(identifier: Column | str) -> Column:
    """Trim surrounding whitespace from an ID and lowercase it. Accents are preserved."""
    return lower(btrim(identifier, lit(PADDING_CHARS)))

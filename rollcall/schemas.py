"""Names, schemas and default durations for the manifest and arrival feeds."""

from datetime import timedelta

MANIFEST = "manifest"
ARRIVAL = "arrival"
FEEDS = (MANIFEST, ARRIVAL)

LINE_SCHEMA = "seq bigint, received_at timestamp, line string"
MANIFEST_SCHEMA = "seq bigint, received_at timestamp, ts timestamp, cube_id string, cameras array<string>"
ARRIVAL_SCHEMA = "seq bigint, received_at timestamp, ts timestamp, camera_id string"
LOG_SCHEMA = f"feed string, {MANIFEST_SCHEMA}, camera_id string"
QUARANTINE_SCHEMA = "feed string, seq bigint, line string, reason string"

FEED_TABLES = {MANIFEST: "manifests", ARRIVAL: "arrivals"}
FEED_SCHEMAS = {MANIFEST: MANIFEST_SCHEMA, ARRIVAL: ARRIVAL_SCHEMA}
FEED_COLUMNS = {
    MANIFEST: ("seq", "received_at", "ts", "cube_id", "cameras"),
    ARRIVAL: ("seq", "received_at", "ts", "camera_id"),
}
LOG_COLUMNS = ("feed", *FEED_COLUMNS[MANIFEST], "camera_id")
MANIFEST_KEY = ("ts", "cube_id")
TILE_KEY = ("ts", "camera_id")
DELIVERY_ORDER = ("received_at", "seq")

COMPLETE = "complete"
INCOMPLETE = "incomplete"
EMPTY = "empty"
ABSENT = "absent"

# How long to wait for the tiles of an event timestamp, and a healthy feed's max out-of-orderness.
DEFAULT_WAIT = timedelta(minutes=25)
DEFAULT_MAX_OUT_OF_ORDERNESS = timedelta(seconds=60)

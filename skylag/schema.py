"""Declared schemas of the tables the jobs read and write.

Every read uses one of these instead of inferring, so a job sees the same
types whatever files it is given.
"""

NOTICES = "seq BIGINT, arrival_time TIMESTAMP, host STRING, topic STRING, body STRING"
WIRE_LINES = "line_id BIGINT, value STRING"
PUBLISH_REQUESTS = "seq BIGINT, submit_time TIMESTAMP, exchange STRING, body STRING"
RECEIPTS = "seq BIGINT, destination STRING, acked BOOLEAN, receipt_time TIMESTAMP"
SAT_ALIASES = "variant STRING, canonical STRING"
CATALOG_SNAPSHOTS = "snapshot_id BIGINT, end_date STRING, doc STRING"
ARROW_ARCHIVE = "file_id BIGINT, path STRING, content STRING"
DESTINATIONS = "destination STRING, node STRING, exchange STRING"

# The stored observation columns, in stored order.
DIMENSIONS = ["band", "coverage", "ingest_source", "instrument", "satellite_id", "section"]
TIMES = ["reception_time", "start_time", "end_time", "create_time"]
OBSERVATION_COLUMNS = ["topic", *DIMENSIONS, *TIMES]
OBSERVATIONS = (
    "topic STRING, band STRING, coverage STRING, ingest_source STRING, instrument STRING, "
    "satellite_id STRING, section STRING, reception_time TIMESTAMP, start_time TIMESTAMP, "
    "end_time TIMESTAMP, create_time TIMESTAMP"
)
STORE = OBSERVATIONS + ", start_date DATE"

# The columns a latency query returns unless told otherwise.
QUERY_COLUMNS = [
    "satellite_id", "band", "coverage", "ingest_source", "instrument", "section", "start_time", "latency",
]

# Label that producers and the viewer use for a missing value.
NOT_AVAILABLE = "Not Available"

TABLE_SCHEMAS = {
    "notices": NOTICES,
    "wire_lines": WIRE_LINES,
    "latency_store": OBSERVATIONS,
    "publish_requests": PUBLISH_REQUESTS,
    "receipts": RECEIPTS,
    "sat_aliases": SAT_ALIASES,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
    "destinations": DESTINATIONS,
    "arrow_archive": ARROW_ARCHIVE,
}

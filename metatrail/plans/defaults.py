"""Default values for job parameters."""

# The table used by the search, lineage and rename jobs.
TABLE_NAME = "DEPOTWAYBILLROWS"
TABLE_PATTERN = "%DEPOT_WAYBILL%ROWS%"
NEW_TABLE_NAME = "depot_waybill_v2"

TRANSFORMATION_IDS = ("3129",)
TOP_FOLDER = "logistics"

CORE_SCHEMA = "DWH_CORE"
STAGE_SCHEMA = "DWH_STAGE"

AS_OF_TIMESTAMP = "2024-04-01T00:00:00+00:00"

MAX_EDIT_DISTANCE = 2
MIN_SIMILARITY = 0.8

# Warehouse tables that are stored as files and therefore have no information schema.
FILE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)

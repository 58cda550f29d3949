"""Column names, schemas and fixed values shared by every layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType

# The eleven business fields of a landing file, in file order. All are text.
LANDING_COLUMNS = [
    "request_id",
    "orderType",
    "requested_by_name",
    "request_created_at",
    "current_status",
    "last_updated_at",
    "latest_comment",
    "owner_name",
    "owner_email",
    "location",
    "department",
]

LANDING_SCHEMA = StructType([StructField(c, StringType(), True) for c in LANDING_COLUMNS])

# The two landing fields that hold times as text.
TIME_COLUMNS = ["request_created_at", "last_updated_at"]

# The only accepted time layout of landing text.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

LINEAGE_COLUMNS = ["_ingested_at", "_source_file", "_env"]
BRONZE_COLUMNS = LANDING_COLUMNS + LINEAGE_COLUMNS

# Cleaned business columns (orderType renamed), in schema order.
BUSINESS_COLUMNS = [
    "request_id",
    "order_type",
    "requested_by_name",
    "request_created_at",
    "current_status",
    "last_updated_at",
    "latest_comment",
    "owner_name",
    "owner_email",
    "location",
    "department",
]
CLEANED_COLUMNS = BUSINESS_COLUMNS + ["_ingested_at", "_cleaned_at"]
VALIDITY_COLUMNS = ["effective_start_date", "effective_end_date", "is_current"]
HISTORY_COLUMNS = CLEANED_COLUMNS + VALIDITY_COLUMNS

_TIMES = {"request_created_at", "last_updated_at", "_ingested_at", "_cleaned_at", "effective_start_date",
          "effective_end_date"}
HISTORY_SCHEMA = StructType(
    [
        StructField(c, BooleanType() if c == "is_current" else TimestampNTZType() if c in _TIMES else StringType(), True)
        for c in HISTORY_COLUMNS
    ]
)



def history_schema(added: Sequence[str] = ()) -> StructType:
    """The history's schema with text columns that landing files have gained, at the end."""
    return StructType([*HISTORY_SCHEMA.fields, *(StructField(c, StringType(), True) for c in added)])


KEY = "request_id"
STATUS = "current_status"
UPDATED = "last_updated_at"

# Text stored for a missing comment.
DEFAULT_COMMENT = "No comment"

# Status words the reports and analyses name.
PENDING = "PENDING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
# Statuses that mean work is still open, and those that end a ticket.
OPEN_STATUSES = ["PENDING", "IN_PROGRESS", "APPROVED", "ON_HOLD"]
FINAL_STATUSES = ["COMPLETED", "FAILED", "CANCELLED"]
# A reopening goes from one of these straight back to an open status.
REOPEN_FROM = ["COMPLETED", "FAILED"]

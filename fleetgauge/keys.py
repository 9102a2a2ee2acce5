"""Key columns for the entities in a fleet.

Every ID except ``server_id`` is unique only within its parent, so joins and aggregations use the full composite key.
"""

# Keys that identify an entity across captures.
DATABASE_KEY = ["server_id", "database_id"]
FILE_KEY = [*DATABASE_KEY, "file_id"]
TABLE_KEY = [*DATABASE_KEY, "object_id"]
INDEX_KEY = [*TABLE_KEY, "index_id"]
UPTIME_KEY = ["server_id", "server_start_time"]

# Keys that identify an entity in a specific capture.
CAPTURE_KEY = ["server_id", "captured_at"]
CAPTURED_DATABASE_KEY = [*CAPTURE_KEY, "database_id"]
CAPTURED_FILE_KEY = [*CAPTURED_DATABASE_KEY, "file_id"]
CAPTURED_TABLE_KEY = [*CAPTURED_DATABASE_KEY, "object_id"]
CAPTURED_INDEX_KEY = [*CAPTURED_TABLE_KEY, "index_id"]
CAPTURED_PARTITION_KEY = [*CAPTURED_INDEX_KEY, "partition_number"]

# Columns that identify an index by name, within its database and across the fleet.
INDEX_NAME_COLUMNS = ["schema_name", "table_name", "index_name"]
NAMED_INDEX_KEY = [*DATABASE_KEY, *INDEX_NAME_COLUMNS]

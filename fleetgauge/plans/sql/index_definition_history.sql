-- Runs of equal statements of each named index.
WITH neighbours AS (
    SELECT *, lag(create_statement) OVER series AS previous_statement, lag(captured_at) OVER series AS previous_capture,
           max(captured_at) OVER named_index AS final_capture
    FROM named_statements
    WINDOW named_index AS (PARTITION BY server_id, database_id, schema_name, table_name, index_name),
           series AS (named_index ORDER BY captured_at)
)
SELECT server_id, database_id, schema_name, table_name, index_name, row_number() OVER series::INTEGER AS version_number,
       captured_at AS valid_from, lead(captured_at) OVER series AS valid_to,
       coalesce(lead(previous_capture) OVER series, final_capture) AS last_seen, previous_statement, create_statement
FROM neighbours
WHERE create_statement IS DISTINCT FROM previous_statement
WINDOW series AS (PARTITION BY server_id, database_id, schema_name, table_name, index_name ORDER BY captured_at)

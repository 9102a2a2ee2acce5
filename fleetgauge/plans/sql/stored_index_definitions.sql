-- The distinct CREATE statements of each named index in the history.
WITH spans AS (
    SELECT server_id, database_id, schema_name, table_name, index_name, create_statement,
           min(date_initially_checked) AS first_seen, max(date_last_checked) AS last_seen
    FROM index_history
    WHERE create_statement IS NOT NULL
    GROUP BY ALL
)
SELECT server_id, database_id, schema_name, table_name, index_name,
       row_number() OVER life::INTEGER AS definition_number,
       first_seen, last_seen, last_seen = captured_at AS is_current, create_statement
FROM spans JOIN newest_captures USING (server_id)
WINDOW life AS (
    PARTITION BY server_id, database_id, schema_name, table_name, index_name ORDER BY first_seen, create_statement)

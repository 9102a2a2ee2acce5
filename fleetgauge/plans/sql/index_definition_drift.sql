-- Copies of an index whose statement is not the commonest one.
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY lower(database_name), schema_name, table_name, index_name, create_statement) AS alike
    FROM index_create_statements
    SEMI JOIN newest_captures USING (server_id, captured_at)
    JOIN captured_databases USING (server_id, captured_at, database_id)
    WHERE create_statement IS NOT NULL
)
SELECT server_id, database_id, object_id, index_id, database_name, schema_name, table_name, index_name,
       count(*) OVER same_index AS copies, max(alike) OVER same_index AS usual_copies, create_statement,
       first(create_statement) OVER (same_index ORDER BY alike DESC, create_statement) AS usual_statement
FROM counted
WINDOW same_index AS (PARTITION BY lower(database_name), schema_name, table_name, index_name)
QUALIFY create_statement != usual_statement

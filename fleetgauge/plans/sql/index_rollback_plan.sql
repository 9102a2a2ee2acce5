-- The differences between each database's statements at a point in time and now.
WITH sides AS (
    SELECT *,
           max(captured_at) FILTER (captured_at <= TIMESTAMP '2024-02-19 12:00:00') OVER of_database AS capture_then,
           max(captured_at) OVER of_database AS capture_now
    FROM named_statements
    WINDOW of_database AS (PARTITION BY server_id, database_id)
    QUALIFY capture_then IS NOT NULL
)
SELECT server_id, database_id, schema_name, table_name, index_name,
       CASE WHEN n.create_statement IS NULL THEN 'create' WHEN t.create_statement IS NULL THEN 'drop'
            ELSE 'replace' END AS plan_action,
       capture_then, capture_now, t.create_statement AS statement_then, n.create_statement AS statement_now
FROM (SELECT * FROM sides WHERE captured_at = capture_then) t
FULL JOIN (SELECT * FROM sides WHERE captured_at = capture_now) n
    USING (server_id, database_id, schema_name, table_name, index_name, capture_then, capture_now)
WHERE statement_then IS DISTINCT FROM statement_now

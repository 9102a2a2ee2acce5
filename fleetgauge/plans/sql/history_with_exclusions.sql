-- Each database's history rows and checks, without and with the databases that were excluded at first.
WITH whole AS (
    SELECT server_id, database_id, database_name, count(*) AS history_rows,
           sum(index_metrics_checks)::BIGINT AS total_checks,
           lower(database_name) IN ('quorvekworks', 'ulmdexoskmarket') AS was_excluded
    FROM index_history GROUP BY ALL
)
SELECT server_id, database_id, database_name, if(was_excluded, 0, history_rows) AS streamed_rows,
       if(was_excluded, 0, total_checks) AS streamed_checks, history_rows, total_checks
FROM whole

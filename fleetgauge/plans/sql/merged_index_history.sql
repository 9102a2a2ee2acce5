-- The index history, with what a second run adds to the captures exported before the cutoff.
WITH first_run AS (
    SELECT index_hash, o.server_start_time, count(*) AS checks
    FROM index_observations o JOIN complete_captures USING (server_id, captured_at)
    WHERE exported_at < TIMESTAMP '2024-03-04'
    GROUP BY ALL
)
SELECT h.*, coalesce(checks, 0)::INTEGER AS checks_before,
       CASE checks_before WHEN 0 THEN 'inserted' WHEN index_metrics_checks THEN 'unchanged' ELSE 'updated' END
           AS merge_action
FROM index_history h LEFT JOIN first_run USING (index_hash, server_start_time)

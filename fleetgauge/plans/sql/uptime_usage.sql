-- What each index's counters gained in each uptime, from one last check of an identity to the next.
WITH checks AS (
    SELECT server_id, database_id, schema_name, table_name, index_name, index_id,
           if(table_name IS NULL, index_hash, NULL) AS nameless_hash, server_start_time, date_last_checked,
           min(date_initially_checked) AS date_initially_checked, max(index_hash) AS last_hash, max(COLUMNS('^user_'))
    FROM index_history
    GROUP BY ALL
),
gains AS (
    SELECT *, if(reading >= lag(reading) OVER uptime, reading - lag(reading) OVER uptime, reading) AS gain
    FROM checks UNPIVOT (reading FOR counter IN (user_seeks, user_scans, user_lookups, user_updates))
    WINDOW uptime AS (
        PARTITION BY server_id, database_id, schema_name, table_name, index_name, index_id, nameless_hash,
                     server_start_time, counter
        ORDER BY date_last_checked)
)
SELECT server_id, database_id, schema_name, table_name, index_name, index_id, nameless_hash, server_start_time,
       min(date_initially_checked) AS first_check, max(date_last_checked) AS last_check,
       arg_max(last_hash, date_last_checked) AS index_hash,
       sum(gain) FILTER (counter <> 'user_updates')::BIGINT AS reads,
       sum(gain) FILTER (counter = 'user_updates')::BIGINT AS writes
FROM gains
GROUP BY ALL

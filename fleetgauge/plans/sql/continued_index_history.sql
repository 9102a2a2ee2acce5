-- The servers' own history rows under the identities of the captured indexes that they describe, merged with these.
WITH own AS (
    SELECT DISTINCT ON (server_id, row_id) * FROM legacy_index_history ORDER BY date_last_checked DESC
),
plain AS (
    SELECT create_statement, regexp_replace(replace(replace(replace(
        regexp_replace(regexp_replace(create_statement, '[''\r\n]', '', 'g'), '&(amp;)+', '&', 'g'),
        '&lt;', '<'), '&gt;', '>'), '&#x0D;', ''), '[^\x00-\x7F]', '?', 'g') AS text
    FROM (SELECT create_statement FROM own UNION SELECT create_statement FROM index_history)
),
wordings AS (
    SELECT create_statement, '\[([^\]]|\]\])*\]( ASC| DESC)?' AS member,
           ' \((' || member || '(, )?)+\)' AS column_list,
           (regexp_replace(text, column_list, '()', 'g'),
            [list_sort(regexp_extract_all(found, member)) FOR found IN regexp_extract_all(text, column_list)])
               AS wording
    FROM plain
),
described AS (
    SELECT r.*, (server_id, database_id, database_name, schema_name, table_name, index_name, index_id, index_type,
                 partition_number, wording) AS description
    FROM (SELECT * FROM own UNION ALL BY NAME SELECT * FROM index_history) r
    JOIN wordings w ON r.create_statement IS NOT DISTINCT FROM w.create_statement
),
matches AS (
    SELECT DISTINCT ON (o.server_id, o.row_id) o.server_id, o.row_id, c.index_hash, c.drop_statement, c.create_statement
    FROM described o
    JOIN described c ON o.description IS NOT DISTINCT FROM c.description AND o.legacy_hash IS NOT NULL
    JOIN index_identities i ON i.index_hash = c.index_hash AND i.last_restored <= o.date_last_checked
    ORDER BY i.last_restored DESC, c.index_hash DESC
),
imported AS (
    SELECT o.* REPLACE (if(m.index_hash IS NULL, o.drop_statement, m.drop_statement) AS drop_statement,
                        if(m.index_hash IS NULL, o.create_statement, m.create_statement) AS create_statement),
           coalesce(m.index_hash, server_id || ':' || coalesce(lower(hex(legacy_hash)), row_id::VARCHAR)) AS index_hash
    FROM own o LEFT JOIN matches m USING (server_id, row_id)
)
SELECT * EXCLUDE (row_id, legacy_hash)
         REPLACE (sum(index_metrics_checks) OVER merged::INTEGER AS index_metrics_checks,
                  min(date_initially_checked) OVER merged AS date_initially_checked),
       sum(if(row_id IS NULL, 0, index_metrics_checks)) OVER merged::INTEGER AS checks_before,
       CASE count(row_id) OVER merged WHEN 0 THEN 'inserted' WHEN count(*) OVER merged THEN 'unchanged'
           ELSE 'updated' END AS merge_action
FROM (SELECT * FROM index_history UNION ALL BY NAME SELECT * FROM imported)
WINDOW merged AS (PARTITION BY index_hash, server_start_time)
QUALIFY row_number() OVER (merged ORDER BY date_last_checked DESC, row_id DESC NULLS FIRST) = 1

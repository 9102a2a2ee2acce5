-- The types that each request names, less those that it excludes.
WITH tokens AS (
    SELECT request_id, server_id, database_name, upper(replace(trim(token, ' '), '_', ' ')) AS token
    FROM (SELECT *, unnest(string_split(regexp_replace(index_types, '[\r\n]', '', 'g'), ',')) AS token
          FROM load_requests)
),
defaults AS (
    SELECT unnest(['HEAP', 'CLUSTERED', 'NONCLUSTERED', 'CLUSTERED COLUMNSTORE', 'NONCLUSTERED COLUMNSTORE']) AS name
),
meanings (word, index_type) AS (
    SELECT name, name FROM defaults UNION ALL SELECT 'ALL', name FROM defaults
    UNION ALL VALUES ('XML', 'XML'), ('SPATIAL', 'SPATIAL')
)
SELECT request_id, server_id, database_name, index_type FROM tokens JOIN meanings ON token = word
EXCEPT
SELECT request_id, server_id, database_name, index_type FROM tokens JOIN meanings ON token = '-' || word

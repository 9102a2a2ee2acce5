-- All pairs of distinct table sets are compared, and their links followed to the end.
WITH RECURSIVE table_sets AS (
    SELECT server_id, database_id, list_sort(list(DISTINCT [lower(schema_name), lower(object_name)])) AS names
    FROM db_objects SEMI JOIN newest_captures USING (server_id, captured_at)
    WHERE is_user_table AND NOT is_ms_shipped AND schema_name IS NOT NULL AND object_name IS NOT NULL
    GROUP BY ALL
),
members AS (SELECT *, dense_rank() OVER (ORDER BY names) AS node, len(names) AS table_count FROM table_sets),
items AS (SELECT DISTINCT node, table_count, unnest(names) AS item FROM members),
links AS (
    SELECT a.node, b.node AS other
    FROM items a JOIN items b USING (item)
    GROUP BY a.node, b.node, a.table_count, b.table_count
    HAVING 2 * count(*) >= a.table_count + b.table_count - count(*)
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other
),
families AS (
    SELECT reach.node, min([server_id, database_id]) AS head, count(*) AS family_size
    FROM reach JOIN members ON members.node = reach.other
    GROUP BY ALL
)
SELECT server_id, database_id, table_count, head[1] AS family_server_id, head[2] AS family_database_id, family_size
FROM members JOIN families USING (node)

-- Every (index id, name) of a table, with all those that it reaches through renames and re-creations.
WITH RECURSIVE sightings AS (
    SELECT *, [server_id, database_id, object_id] AS of_table,
           dense_rank() OVER (PARTITION BY server_id, database_id, object_id ORDER BY captured_at) AS step,
           dense_rank() OVER (ORDER BY server_id, database_id, object_id, index_id, index_name) AS node
    FROM captured_indexes
    WHERE index_name IS NOT NULL
),
nodes AS (
    SELECT node, of_table, server_id, database_id, object_id, index_id, index_name,
           min(captured_at) AS first_seen, max(captured_at) AS last_seen
    FROM sightings
    GROUP BY ALL
),
links AS (
    SELECT a.node, b.node AS other FROM nodes a JOIN nodes b USING (of_table, index_name)
    UNION
    SELECT a.node, b.node FROM sightings a JOIN sightings b USING (of_table, index_id) WHERE abs(a.step - b.step) = 1
),
reach AS (
    SELECT node, node AS other FROM nodes
    UNION
    SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other
)
SELECT n.* EXCLUDE (node, of_table),
       first(o.index_id ORDER BY o.first_seen, o.index_id) AS root_index_id,
       first(o.index_name ORDER BY o.first_seen, o.index_id) AS root_index_name, count(*) AS lineage_size
FROM nodes n JOIN reach USING (node) JOIN nodes o ON o.node = reach.other
GROUP BY ALL

-- Tables without the name and the role of an index for which more than half of their copies have a statement.
WITH existing AS (
    SELECT *, lower(database_name) AS application,
           if(type_code IN (1, 5), 'clustered', [type_code::VARCHAR, key_columns, included_columns,
              filter_definition]::VARCHAR) AS role
    FROM user_table_indexes
    SEMI JOIN newest_captures USING (server_id, captured_at)
    JOIN captured_databases USING (server_id, captured_at, database_id)
    LEFT JOIN (SELECT * EXCLUDE (schema_name, table_name, index_name) FROM index_create_statements)
        USING (server_id, captured_at, database_id, object_id, index_id)
    LEFT JOIN index_column_lists USING (server_id, captured_at, database_id, object_id, index_id)
),
existing_tables AS (
    SELECT *, count(*) OVER (PARTITION BY application, schema_name, table_name) AS table_copies
    FROM (SELECT DISTINCT server_id, database_id, object_id, database_name, application, schema_name, table_name
          FROM existing)
),
usual AS (
    SELECT application, schema_name, table_name, index_name, sum(alike)::BIGINT AS copies,
           first(create_statement ORDER BY alike DESC, create_statement) AS usual_statement
    FROM (SELECT application, schema_name, table_name, index_name, create_statement, count(*) AS alike
          FROM (SELECT DISTINCT ON (server_id, database_id, object_id, index_name) *
                FROM existing WHERE create_statement IS NOT NULL ORDER BY create_statement)
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT server_id, database_id, object_id, database_name, schema_name, table_name, index_name,
       table_copies, copies, usual_statement
FROM existing_tables
JOIN usual USING (application, schema_name, table_name)
JOIN (SELECT create_statement AS usual_statement, min(role) AS role FROM existing GROUP BY ALL) USING (usual_statement)
ANTI JOIN existing USING (server_id, database_id, object_id, index_name)
ANTI JOIN existing AS alike USING (server_id, database_id, object_id, role)
WHERE copies * 2 > table_copies

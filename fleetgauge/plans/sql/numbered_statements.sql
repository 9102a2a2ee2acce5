-- The statements of each database's create and drop script, in order.
SELECT server_id, database_name, script_kind,
       row_number() OVER (PARTITION BY server_id, database_name, script_kind
                          ORDER BY table_name, index_name, schema_name, index_type) AS statement_number,
       statement_text
FROM (SELECT *, unnest(['create', 'drop']) AS script_kind, unnest([create_statement, drop_statement]) AS statement_text
      FROM index_scripts)
WHERE statement_text IS NOT NULL

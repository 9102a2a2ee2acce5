-- The guarded CREATE statement of each scriptable index. format() gives null if any argument is null.
SELECT server_id, captured_at, database_id, object_id, index_id, schema_name, table_name, index_name,
       regexp_replace(format(
           'IF NOT EXISTS(SELECT * FROM sys.indexes WHERE object_id = object_id(''{0}'') AND NAME =''{1}'') '
           || 'BEGIN CREATE {2}{3} INDEX [{4}] ON [{5}].[{6}] {7}WITH ({8}) ON [{9}]; PRINT ''CREATED {0}.{1}'' END;',
           replace(schema_name || '.' || table_name, '''', ''''''), replace(index_name, '''', ''''''),
           if(is_unique, 'UNIQUE ', ''), type_desc,
           replace(index_name, ']', ']]'), replace(schema_name, ']', ']]'), replace(table_name, ']', ']]'),
           if(type_desc IN ('CLUSTERED COLUMNSTORE', 'NONCLUSTERED COLUMNSTORE'),
              format('({}) ', included_columns),
              format('({}) {}{}', key_columns, coalesce(format('INCLUDE ({})', included_columns), ''),
                     if(has_filter AND trim(filter_definition, ' ') != '', 'WHERE ' || filter_definition, ''))),
           o.index_options, replace(filegroup_name, ']', ']]')
       ), '[\r\n]', '', 'g') AS create_statement
FROM user_table_indexes
JOIN index_options o USING (server_id, captured_at, database_id, object_id, index_id)
LEFT JOIN index_column_lists USING (server_id, captured_at, database_id, object_id, index_id)

-- Every captured file's growth step and size limit in words.
SELECT server_id, database_id, file_id, file_name, captured_at,
       format('By {}{}',
              if(is_percent_growth, growth || '% -', if(NOT is_percent_growth, growth // 128 || ' MB -', '')),
              if(max_size = 0, 'DISABLED',
                 if(max_size = -1, ' Unrestricted', format(' Restricted to {} GB', max_size // 131072)))) AS auto_growth
FROM captured_files

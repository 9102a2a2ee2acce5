-- Each current file grown until it holds twice its contents: step by step in percent, all at once in pages.
WITH RECURSIVE growing AS (
    SELECT server_id, database_id, file_id, size_pages, growth, is_percent_growth, max_size,
           2 * space_used AS target_pages, 0::BIGINT AS growth_events, size_pages AS final_pages
    FROM captured_files SEMI JOIN newest_captures USING (server_id, captured_at)
    WHERE size_pages > 0 AND space_used IS NOT NULL
    UNION ALL
    SELECT server_id, database_id, file_id, size_pages, growth, is_percent_growth, max_size, target_pages,
           growth_events + steps, least(final_pages + steps * step, cap)
    FROM (SELECT *, if(max_size > 0, max_size, NULL) AS cap,
                 if(is_percent_growth, (final_pages * growth + 99) // 100, growth) AS step,
                 if(is_percent_growth, 1, (least(target_pages, cap) - final_pages + step - 1) // step) AS steps
          FROM growing
          WHERE final_pages < target_pages AND growth > 0 AND (max_size < 0 OR final_pages < max_size))
)
SELECT server_id, database_id, file_id, size_pages, target_pages, growth_events, final_pages,
       final_pages >= target_pages AS reaches_target
FROM growing
QUALIFY growth_events = max(growth_events) OVER (PARTITION BY server_id, database_id, file_id)

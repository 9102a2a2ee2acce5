-- The next autogrowth of each current file.
SELECT server_id, database_id, file_id, size_pages, size_pages - space_used AS free_pages,
       CASE WHEN max_size = 0 OR step <= 0 THEN 'fixed' WHEN max_size < 0 THEN 'unlimited'
            WHEN size_pages >= max_size THEN 'at_limit' WHEN size_pages + step >= max_size THEN 'last_step'
            ELSE 'limited' END AS growth_status,
       CASE WHEN growth_status IN ('fixed', 'at_limit') THEN 0 WHEN growth_status = 'last_step'
            THEN max_size - size_pages ELSE step END AS next_growth_pages,
       CASE WHEN growth_status IN ('fixed', 'at_limit') THEN 0 WHEN growth_status != 'unlimited'
            THEN max_size - size_pages END AS headroom_pages
FROM (SELECT *, if(is_percent_growth, (size_pages * growth + 99) // 100, growth) AS step FROM captured_files)
SEMI JOIN newest_captures USING (server_id, captured_at)

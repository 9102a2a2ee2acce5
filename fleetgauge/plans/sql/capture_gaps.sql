-- Runs of days without a capture, found by listing every day.
WITH covered AS (SELECT DISTINCT server_id, captured_at::DATE AS day FROM server_info),
calendar AS (
    SELECT server_id, unnest(generate_series(min(day), (SELECT max(day) FROM covered), INTERVAL 1 DAY))::DATE AS day
    FROM covered
    GROUP BY server_id
),
missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY server_id ORDER BY day)::INTEGER AS gap
    FROM calendar ANTI JOIN covered USING (server_id, day)
)
SELECT server_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missed_days,
       max(day) = (SELECT max(day) FROM covered) AS is_open
FROM missed
GROUP BY server_id, gap

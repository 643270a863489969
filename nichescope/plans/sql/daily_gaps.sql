-- uses: clean_self_daily
WITH calendar AS (
    SELECT subject_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM clean_self_daily
    GROUP BY subject_id
), absent AS (
    SELECT *, date - (row_number() OVER (PARTITION BY subject_id ORDER BY date))::INTEGER AS stretch
    FROM calendar ANTI JOIN clean_self_daily USING (subject_id, date)
)
SELECT subject_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM absent
GROUP BY subject_id, stretch

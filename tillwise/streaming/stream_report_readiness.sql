-- uses: row_dates, source_coverage, complete_runs, aligned_period
WITH progress AS (
    SELECT store_id, feed, max(report_date) FILTER (report_date <= '2025-09-30') AS reached
    FROM source_coverage LEFT JOIN row_dates USING (store_id, feed)
    GROUP BY store_id, feed
)
SELECT store_id, (SELECT count(*) FROM complete_runs r WHERE r.store_id = p.store_id) AS complete_days,
       current_end, current_end IS NOT NULL AS ready, slowest_feed
FROM (SELECT store_id, first(feed ORDER BY reached NULLS FIRST, feed) AS slowest_feed
      FROM progress GROUP BY store_id HAVING count(reached) > 0) p
LEFT JOIN aligned_period USING (store_id)

-- uses: complete_runs
SELECT store_id, max(report_date) - 13 AS previous_start, max(report_date) - 7 AS previous_end,
       max(report_date) - 6 AS current_start, max(report_date) AS current_end
FROM complete_runs
WHERE run_length >= 14
GROUP BY store_id

-- uses: row_dates
SELECT store_id, feed,
       count(*) FILTER (WHERE kept) AS kept_rows,
       count(*) FILTER (WHERE report_date < '2025-07-03') AS earlier_rows,
       count(*) FILTER (WHERE report_date > '2025-09-30') AS later_rows,
       count(*) - count(report_date) AS undated_rows,
       count(DISTINCT report_date) FILTER (WHERE kept) AS kept_days
FROM (SELECT *, report_date BETWEEN '2025-07-03' AND '2025-09-30' AS kept FROM row_dates)
GROUP BY store_id, feed

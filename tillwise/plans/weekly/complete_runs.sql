-- Every complete day before the run date, with the number of consecutive complete days up to it.
-- uses: row_dates
SELECT store_id, report_date,
       row_number() OVER (PARTITION BY store_id, island ORDER BY report_date) AS run_length
FROM (SELECT store_id, report_date,
             report_date - row_number() OVER (PARTITION BY store_id ORDER BY report_date)::INT AS island
      FROM row_dates
      WHERE is_core AND report_date <= '2025-09-30'
      GROUP BY store_id, report_date
      HAVING count(DISTINCT feed) = 4)

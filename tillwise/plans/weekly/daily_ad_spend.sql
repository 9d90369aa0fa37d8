-- uses: week_days
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY report_date)::INT AS ord, report_date,
       (isodow(report_date) - 1)::INT AS weekday, cost,
       sum(cost) OVER (PARTITION BY store_id)::DECIMAL(28, 6) AS week_cost
FROM (SELECT store_id, report_date, coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost
      FROM week_days LEFT JOIN ad_group_days USING (store_id, report_date)
      WHERE period = 'current'
      GROUP BY ALL)

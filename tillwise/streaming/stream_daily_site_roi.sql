SELECT *, CASE WHEN revenue IS NULL THEN NULL WHEN ad_spend = 0 THEN 0 ELSE revenue / ad_spend END AS site_roi,
       CASE WHEN ad_spend = 0 THEN 0 ELSE ad_value / ad_spend END AS roas
FROM (SELECT store_id, report_date, coalesce(sum(total_sales), 0)::DECIMAL(28, 6) AS revenue
      FROM store_daily GROUP BY ALL)
FULL JOIN (SELECT store_id, report_date, coalesce(sum(cost), 0)::DECIMAL(28, 6) AS ad_spend,
                  coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS ad_value
           FROM ad_group_days GROUP BY ALL) USING (store_id, report_date)
WHERE report_date IS NOT NULL

-- All ad groups of the current week, by name, with their budget advice.
-- uses: week_days
SELECT *, coalesce(conversion_value / nullif(cost, 0), 0) AS roas,
       CASE WHEN conversions >= 1 AND roas >= 1 THEN 'increase'
            WHEN conversions < 1
                 AND cost >= greatest(50, median(cost::DOUBLE) OVER (PARTITION BY store_id)) THEN 'reduce'
            ELSE 'observe' END AS action
FROM (SELECT store_id, campaign_name, ad_group_name,
             coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
             coalesce(sum(clicks), 0)::BIGINT AS clicks,
             coalesce(sum(conversions), 0)::DECIMAL(28, 6) AS conversions,
             coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS conversion_value
      FROM ad_group_days JOIN week_days USING (store_id, report_date)
      WHERE period = 'current'
      GROUP BY ALL)

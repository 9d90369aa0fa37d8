-- The executive summary without its sentences.
-- uses: week_pairs, kpi_comparison, next_actions
SELECT store_id, c.revenue, deltas['revenue'] AS revenue_delta, c.orders,
       c.conversion_rate, deltas['conversion_rate'] AS conversion_rate_delta,
       c.ad_spend, c.roas, deltas['roas'] AS roas_delta, c.ad_value,
       c.seo_impressions, c.seo_clicks, c.seo_ctr, deltas['seo_ctr'] AS seo_ctr_delta,
       coalesce(task, 'find_biggest_lever') AS first_task, target AS first_target
FROM week_pairs
JOIN (SELECT store_id, map_from_entries(list((metric, delta))) AS deltas
      FROM kpi_comparison GROUP BY store_id) USING (store_id)
LEFT JOIN (FROM next_actions WHERE ord = 1) USING (store_id)

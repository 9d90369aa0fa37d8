-- uses: fetched_days, ingest_ads
WITH sides AS (
    SELECT store_id, report_date, campaign_id, ad_group_id, false AS is_new, coalesce(clicks, 0) AS clicks,
           coalesce(cost, 0) AS cost, coalesce(conversions, 0) AS conversions
    FROM ad_group_days SEMI JOIN (FROM fetched_days WHERE feed = 'ad_group_days') USING (store_id, report_date)
    UNION ALL
    SELECT store_id, report_date, campaign_id, ad_group_id, true, clicks, cost, conversions
    FROM ingest_ads WHERE feed = 'ad_group_days'
)
SELECT store_id, report_date, campaign_id, ad_group_id,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'restated' ELSE 'removed' END AS outcome,
       sum(clicks) FILTER (NOT is_new)::BIGINT AS old_clicks,
       sum(clicks) FILTER (is_new)::BIGINT AS new_clicks,
       sum(cost) FILTER (NOT is_new)::DECIMAL(28, 6) AS old_cost,
       sum(cost) FILTER (is_new)::DECIMAL(28, 6) AS new_cost,
       sum(conversions) FILTER (NOT is_new)::DECIMAL(28, 6) AS old_conversions,
       sum(conversions) FILTER (is_new)::DECIMAL(28, 6) AS new_conversions
FROM sides
GROUP BY store_id, report_date, campaign_id, ad_group_id
HAVING (old_clicks, old_cost, old_conversions) IS DISTINCT FROM (new_clicks, new_cost, new_conversions)

WITH campaigns AS (
    SELECT store_id, campaign_id,
           first(campaign_name ORDER BY campaign_name IS NULL, report_date DESC, campaign_name) AS campaign_name,
           count(DISTINCT ad_group_id) AS ad_groups,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
           coalesce(sum(conversions), 0)::DECIMAL(28, 6) AS conversions,
           coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS conversion_value
    FROM ad_group_days
    GROUP BY store_id, campaign_id
)
SELECT store_id, campaign_id, campaign_name, row_number() OVER by_cost::INT AS ord, ad_groups, clicks, cost,
       conversions, conversion_value,
       coalesce(conversion_value / nullif(cost, 0), 0) AS roas, cost / nullif(conversions, 0) AS cpa,
       coalesce(cost / nullif(sum(cost) OVER store, 0), 0) AS cost_share,
       coalesce(sum(cost) OVER by_cost / nullif(sum(cost) OVER store, 0), 0) AS cumulative_share
FROM campaigns
WINDOW store AS (PARTITION BY store_id), by_cost AS (PARTITION BY store_id ORDER BY cost DESC, campaign_id)

-- The sums of every ad group over all dates.
SELECT store_id, campaign_id, campaign_name, ad_group_id, ad_group_name,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
       coalesce(sum(conversions), 0)::DECIMAL(28, 6) AS conversions,
       coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS conversion_value
FROM ad_group_days
GROUP BY ALL

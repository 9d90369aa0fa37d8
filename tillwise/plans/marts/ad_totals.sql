SELECT store_id, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
       coalesce(sum(conversions), 0)::DECIMAL(28, 6) AS conversions,
       coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS revenue
FROM ad_group_days
GROUP BY store_id

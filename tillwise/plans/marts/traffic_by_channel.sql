-- uses: conform_channel_traffic
SELECT store_id, coalesce(t.channel, '(not set)') AS channel,
       sum(sessions)::BIGINT AS sessions,
       sum(engaged_sessions)::BIGINT AS engaged_sessions,
       sum(conversions)::DECIMAL(28, 6) AS conversions,
       sum(ecommerce_purchases)::BIGINT AS orders,
       sum(total_revenue)::DECIMAL(28, 6) AS revenue
FROM conform_channel_traffic t
GROUP BY store_id, t.channel

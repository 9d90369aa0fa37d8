-- uses: store_totals, traffic_by_channel, ad_totals
SELECT *, coalesce(orders / nullif(sessions, 0), 0) AS conversion_rate,
       coalesce(revenue / nullif(orders, 0), 0) AS aov,
       coalesce(ad_value / nullif(ad_spend, 0), 0) AS roas,
       coalesce(ad_spend / nullif(ad_conversions, 0), 0) AS cpa
FROM (SELECT store_id, coalesce(shop.revenue, web.revenue, 0)::DECIMAL(28, 6) AS revenue,
             coalesce(shop.orders, web.orders, 0)::BIGINT AS orders,
             coalesce(web.sessions, 0)::BIGINT AS sessions, coalesce(ads.cost, 0) AS ad_spend,
             coalesce(ads.conversions, 0) AS ad_conversions, coalesce(ads.revenue, 0) AS ad_value
      FROM stores
      LEFT JOIN store_totals shop USING (store_id)
      LEFT JOIN (SELECT store_id, sum(revenue) AS revenue, sum(orders) AS orders, sum(sessions) AS sessions
                 FROM traffic_by_channel GROUP BY store_id) web USING (store_id)
      LEFT JOIN ad_totals ads USING (store_id))

-- uses: landing_page_performance
SELECT store_id, landing_page_url, sessions, add_to_cart, begin_checkout, orders, ad_cost, conversion_rate,
       store_rate, sessions * store_rate - orders AS missed_orders
FROM landing_page_performance
JOIN (SELECT store_id, coalesce(sum(orders) / nullif(sum(sessions), 0), 0) AS store_rate
      FROM landing_page_performance GROUP BY store_id) USING (store_id)
WHERE sessions >= 100 AND conversion_rate < store_rate

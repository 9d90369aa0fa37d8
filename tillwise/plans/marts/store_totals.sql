SELECT store_id, coalesce(sum(orders), 0)::BIGINT AS orders,
       coalesce(sum(total_sales), 0)::DECIMAL(28, 6) AS revenue
FROM (SELECT store_id, orders, total_sales FROM store_daily
      UNION ALL
      SELECT store_id, orders, total_sales FROM connector_orders
      WHERE store_id NOT IN (SELECT store_id FROM store_daily)
      UNION ALL
      SELECT store_id, 1, total_price FROM store_orders
      WHERE store_id NOT IN (SELECT store_id FROM store_daily
                             UNION SELECT store_id FROM connector_orders))
GROUP BY store_id

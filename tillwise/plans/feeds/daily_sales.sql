-- uses: dated_orders
SELECT c.store_id, report_date, count(order_name) AS orders,
       coalesce(sum(total_price), 0)::DECIMAL(28, 6) AS total_sales
FROM (SELECT store_id, DATE '2025-07-03' + unnest(range(90))::INT AS report_date
      FROM (SELECT store_id FROM stores UNION SELECT store_id FROM store_orders)) c
LEFT JOIN dated_orders o ON o.store_id = c.store_id AND order_date = report_date
GROUP BY c.store_id, report_date

-- uses: dated_orders
SELECT store_id, order_date AS report_date, count(order_name) AS orders,
       coalesce(sum(total_price), 0)::DECIMAL(28, 6) AS total_sales
FROM dated_orders
WHERE order_date IS NOT NULL
GROUP BY ALL

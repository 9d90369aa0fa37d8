-- The orders with the day that is written in their timestamps.
SELECT *, CASE WHEN regexp_matches(created_at, '^\d{4}-\d\d-\d\d')
               THEN try_cast(left(created_at, 10) AS DATE) END AS order_date
FROM store_orders

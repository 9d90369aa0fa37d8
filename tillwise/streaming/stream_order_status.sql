SELECT DISTINCT ON (store_id, order_id)
       store_id, order_id, total_price, financial_status, fulfillment_status,
       min(landed_at) OVER history AS first_landed_at, max(landed_at) OVER history AS last_landed_at,
       count(DISTINCT landed_at) OVER history AS versions
FROM store_orders
WINDOW history AS (PARTITION BY store_id, order_id)
ORDER BY landed_at DESC, total_price, financial_status, fulfillment_status

-- uses: dated_orders, ingest_orders
WITH stored AS (
    SELECT DISTINCT ON (store_id, order_id)
           store_id, order_id, struct_pack(order_date, total_price, financial_status, fulfillment_status) AS earlier
    FROM dated_orders
    ORDER BY landed_at DESC, total_price, financial_status, fulfillment_status, order_date
), fetched AS (
    SELECT DISTINCT ON (store_id, order_id)
           store_id, order_id, struct_pack(order_date, total_price, financial_status, fulfillment_status) AS later
    FROM ingest_orders
    WHERE order_id IS NOT NULL
    ORDER BY total_price, financial_status, fulfillment_status, order_date
)
SELECT store_id, order_id, unnest(coalesce(later, earlier)),
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'kept'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored FULL JOIN fetched USING (store_id, order_id)

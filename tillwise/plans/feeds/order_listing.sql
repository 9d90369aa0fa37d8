-- uses: dated_orders
SELECT store_id, order_date, order_name, total_price, financial_status, fulfillment_status
FROM dated_orders

-- uses: dated_events, aligned_period, week_days
SELECT store_id,
       coalesce(sum(carts) FILTER (period = 'current'), 0)::BIGINT AS add_to_cart,
       coalesce(sum(carts) FILTER (period = 'previous'), 0)::BIGINT AS previous_add_to_cart,
       coalesce(sum(checkouts) FILTER (period = 'current'), 0)::BIGINT AS begin_checkout,
       coalesce(sum(checkouts) FILTER (period = 'previous'), 0)::BIGINT AS previous_begin_checkout
FROM (SELECT *, if(event_name = 'add_to_cart', event_count, 0) AS carts,
             if(event_name = 'begin_checkout', event_count, 0) AS checkouts
      FROM dated_events SEMI JOIN aligned_period USING (store_id)
      WHERE report_date IS NOT NULL)
LEFT JOIN week_days USING (store_id, report_date)
GROUP BY store_id

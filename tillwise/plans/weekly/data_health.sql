-- uses: week_pairs, funnel_event_totals
SELECT store_id, 1 AS ord, 'coverage' AS check_name, 'pass' AS status, NULL::DECIMAL(28, 6) AS figure,
       max(report_date) AS last_search_date
FROM organic_search SEMI JOIN week_pairs USING (store_id)
GROUP BY store_id
UNION ALL
SELECT store_id, 2, 'store_orders', if(c.orders >= 0, 'pass', 'abnormal'), c.orders, NULL FROM week_pairs
UNION ALL
SELECT store_id, 3, 'dated_funnel', if(add_to_cart IS NULL, 'needs_fix', 'pass'), NULL, NULL
FROM week_pairs LEFT JOIN funnel_event_totals USING (store_id)
UNION ALL
SELECT store_id, 4, 'ad_value_gap', if(abs(c.ad_value - c.revenue) > 1, 'watch', 'pass'),
       (c.ad_value - c.revenue)::DECIMAL(28, 6), NULL
FROM week_pairs

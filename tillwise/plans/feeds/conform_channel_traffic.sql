-- uses: traffic_numbers
SELECT store_id, day AS report_date, channel,
       coalesce(s.whole, 0) AS sessions,
       coalesce(e.whole, 0) AS engaged_sessions,
       coalesce(c.amount, 0) AS conversions,
       coalesce(p.whole, 0) AS ecommerce_purchases,
       coalesce(r.amount, 0) AS total_revenue,
       (6 - list_count([day::TEXT, s.text, e.text, c.text, p.text, r.text]))::INT AS unreadable
FROM (SELECT *, CASE WHEN regexp_full_match(report_date, '\d{8}')
                     THEN try_strptime(report_date, '%Y%m%d')::DATE END AS day
      FROM channel_traffic) t
LEFT JOIN traffic_numbers s ON s.text = t.sessions
LEFT JOIN traffic_numbers e ON e.text = t.engaged_sessions
LEFT JOIN traffic_numbers c ON c.text = t.conversions
LEFT JOIN traffic_numbers p ON p.text = t.ecommerce_purchases
LEFT JOIN traffic_numbers r ON r.text = t.total_revenue

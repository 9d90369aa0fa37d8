-- uses: kpi_comparison, week_pairs
SELECT store_id, list_position(['revenue', 'sessions', 'aov', 'ad_spend'], metric) AS ord,
       CASE metric WHEN 'revenue' THEN 'business' WHEN 'sessions' THEN 'traffic'
                   WHEN 'aov' THEN 'aov' ELSE 'ads' END AS area,
       CASE WHEN metric = 'ad_spend'
                THEN if(c.ad_spend > p.ad_spend AND NOT c.orders > p.orders, 'pressured', 'watch')
            WHEN tone = 'up' THEN 'improved'
            WHEN tone = 'down' THEN 'pressured'
            ELSE 'flat' END AS status,
       CASE WHEN metric <> 'revenue' THEN NULL
            WHEN c.revenue < p.revenue AND NOT c.sessions < p.sessions THEN 'traffic_not_converting'
            WHEN NOT c.revenue < p.revenue AND c.ad_spend > p.ad_spend THEN 'growth_with_higher_spend'
            ELSE 'review_trend' END AS finding,
       current_value, previous_value
FROM kpi_comparison JOIN week_pairs USING (store_id)
WHERE metric IN ('revenue', 'sessions', 'aov', 'ad_spend')

-- uses: overall_summary, diagnostic_priorities, build_marts
SELECT store_id, revenue, orders, sessions, conversion_rate, ad_spend, ad_conversions, ad_value, roas, cpa,
       list_filter(['channel_performance', 'landing_page_performance', 'ads_diagnosis', 'search_opportunities'],
                   lambda name: list_contains(unfilled, name)) AS empty_marts,
       priorities
FROM overall_summary
JOIN (SELECT store_id, list(mart) FILTER (status = 'empty') AS unfilled
      FROM build_marts GROUP BY store_id) USING (store_id)
JOIN (SELECT store_id, list(priority ORDER BY ord) AS priorities
      FROM diagnostic_priorities GROUP BY store_id) USING (store_id)

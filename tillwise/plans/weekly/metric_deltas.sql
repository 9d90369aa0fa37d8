-- Every compared metric with both weeks' values and its change.
-- uses: period_summary
WITH weekly AS (
    SELECT store_id, period, ad_conversions = 0 AS unconverted,
           unnest(['revenue', 'orders', 'sessions', 'conversion_rate', 'aov', 'ad_spend', 'roas', 'cpa',
                   'seo_impressions', 'seo_clicks', 'seo_ctr', 'site_roi']) AS metric,
           unnest([revenue, orders, sessions, conversion_rate, aov, ad_spend, roas, cpa,
                   seo_impressions, seo_clicks, seo_ctr, site_roi]::DOUBLE[]) AS figure,
           unnest(range(1, 13))::INT AS ord
    FROM period_summary
)
SELECT store_id, ord, metric, c.figure AS current_value, p.figure AS previous_value,
       c.unconverted AS current_unconverted, p.unconverted AS previous_unconverted,
       CASE WHEN metric IN ('conversion_rate', 'seo_ctr') THEN 'points'
            WHEN p.figure = 0 AND c.figure <> 0 THEN 'from_zero'
            ELSE 'relative' END AS kind,
       CASE kind WHEN 'points' THEN (c.figure - p.figure) * 100
                 WHEN 'relative' THEN coalesce((c.figure - p.figure) / nullif(abs(p.figure), 0), 0)
       END AS delta
FROM weekly c JOIN weekly p USING (store_id, ord, metric)
WHERE c.period = 'current' AND p.period = 'previous'

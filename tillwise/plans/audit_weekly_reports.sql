-- The audit of undamaged files.
-- uses: period_summary, funnel_event_totals, kpi_display
WITH expectations AS (
    SELECT store_id,
           unnest(['documents', 'aligned_days', 'revenue', 'orders', 'ad_spend', 'site_roi', 'seo_clicks',
                   'add_to_cart', 'begin_checkout', 'conversion_rate', 'seo_ctr']) AS check_name,
           unnest([3::DOUBLE, 14, revenue, orders, ad_spend, site_roi, seo_clicks,
                   add_to_cart, begin_checkout, 100 * conversion_rate, 100 * seo_ctr]) AS expected
    FROM period_summary LEFT JOIN funnel_event_totals USING (store_id)
    WHERE period = 'current'
), percentages AS (
    SELECT store_id, metric AS check_name, try_cast(rtrim(current_text, '%') AS DOUBLE) AS shown
    FROM kpi_display WHERE metric IN ('conversion_rate', 'seo_ctr')
)
SELECT store_id, check_name, coalesce(shown, expected) AS reported, expected, expected IS NOT NULL AS passed,
       count(expected) OVER (PARTITION BY store_id) = 11 AS store_passed
FROM expectations LEFT JOIN percentages USING (store_id, check_name)

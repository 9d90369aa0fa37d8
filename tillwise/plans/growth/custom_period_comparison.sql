-- uses: complete_runs, core_measures
WITH sums AS (
    SELECT store_id, current_end, report_date > current_end - 28 AS is_current,
           [sum(revenue), sum(orders), sum(sessions), sum(orders) / nullif(sum(sessions), 0),
            sum(revenue) / nullif(sum(orders), 0), sum(ad_spend), sum(ad_value) / nullif(sum(ad_spend), 0),
            sum(seo_clicks)]::DOUBLE[] AS figures
    FROM (SELECT store_id, max(report_date) AS current_end FROM complete_runs WHERE run_length >= 56 GROUP BY ALL)
    JOIN core_measures USING (store_id)
    WHERE report_date BETWEEN current_end - 55 AND current_end
    GROUP BY ALL
), metrics AS (
    SELECT store_id, current_end, is_current, coalesce(figure, 0) AS figure, metric
    FROM (SELECT *, unnest(figures) AS figure,
                 unnest(['revenue', 'orders', 'sessions', 'conversion_rate', 'aov', 'ad_spend', 'roas',
                         'seo_clicks']) AS metric
          FROM sums)
)
SELECT store_id, current_end, metric, c.figure AS current_value, p.figure AS previous_value,
       CASE WHEN metric = 'conversion_rate' THEN (c.figure - p.figure) * 100
            WHEN c.figure = 0 AND p.figure = 0 THEN 0
            ELSE (c.figure - p.figure) / nullif(abs(p.figure), 0) END AS delta
FROM metrics c JOIN metrics p USING (store_id, current_end, metric)
WHERE c.is_current AND NOT p.is_current

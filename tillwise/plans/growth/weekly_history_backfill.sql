-- uses: complete_runs, core_measures
WITH weeks AS (
    SELECT r.store_id, r.report_date AS week_end, run_length,
           sum(m.revenue)::DECIMAL(28, 6) AS revenue, sum(m.orders)::BIGINT AS orders,
           sum(m.sessions)::BIGINT AS sessions, sum(m.ad_spend)::DECIMAL(28, 6) AS ad_spend,
           sum(m.seo_clicks)::BIGINT AS seo_clicks,
           coalesce(sum(m.orders) / nullif(sum(m.sessions), 0), 0) AS rate,
           coalesce(sum(m.revenue) / nullif(sum(m.orders), 0), 0) AS aov
    FROM complete_runs r
    JOIN core_measures m ON m.store_id = r.store_id AND m.report_date BETWEEN r.report_date - 6 AND r.report_date
    GROUP BY ALL
), compared AS (
    SELECT c.store_id, c.week_end AS current_end, c.revenue, p.revenue AS previous_revenue,
           c.orders, p.orders AS previous_orders, c.sessions, p.sessions AS previous_sessions,
           c.ad_spend, c.seo_clicks,
           (c.sessions - p.sessions) * p.rate * p.aov AS traffic,
           c.sessions * (c.rate - p.rate) * p.aov AS conversion,
           c.sessions * c.rate * (c.aov - p.aov) AS basket
    FROM weeks c JOIN weeks p ON p.store_id = c.store_id AND p.week_end = c.week_end - 7
    WHERE c.run_length >= 14
)
SELECT * EXCLUDE (traffic, conversion, basket),
       if(abs(traffic) < 0.000001, 0, traffic) AS traffic_effect,
       if(abs(conversion) < 0.000001, 0, conversion) AS conversion_effect,
       if(abs(basket) < 0.000001, 0, basket) AS aov_effect
FROM compared

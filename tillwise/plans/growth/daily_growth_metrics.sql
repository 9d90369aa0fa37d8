-- uses: core_measures
WITH calendar AS (
    SELECT store_id, DATE '2025-07-03' + unnest(range(90))::INT AS report_date
    FROM (SELECT DISTINCT store_id FROM core_measures)
)
SELECT c.store_id, c.report_date,
       count(DISTINCT feed) FILTER (m.report_date = c.report_date)::INT AS feeds_present,
       sum(m.revenue) FILTER (m.report_date = c.report_date)::DECIMAL(28, 6) AS revenue,
       sum(m.orders) FILTER (m.report_date = c.report_date)::BIGINT AS orders,
       sum(m.sessions) FILTER (m.report_date = c.report_date)::BIGINT AS sessions,
       sum(m.ad_spend) FILTER (m.report_date = c.report_date)::DECIMAL(28, 6) AS ad_spend,
       sum(m.seo_clicks) FILTER (m.report_date = c.report_date)::BIGINT AS seo_clicks,
       coalesce(sum(m.revenue), 0)::DECIMAL(28, 6) AS revenue_7d,
       coalesce(sum(m.orders) / nullif(sum(m.sessions), 0), 0) AS conversion_rate_7d,
       coalesce(sum(m.revenue) / nullif(sum(m.ad_spend), 0), 0) AS site_roi_7d
FROM calendar c
LEFT JOIN core_measures m
       ON m.store_id = c.store_id AND m.report_date BETWEEN c.report_date - 6 AND c.report_date
GROUP BY c.store_id, c.report_date

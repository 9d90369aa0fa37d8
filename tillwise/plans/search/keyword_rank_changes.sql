-- uses: organic_keywords, week_days
WITH weekly AS (
    SELECT store_id, query, period, sum(clicks) AS clicks, sum(impressions) AS impressions,
           avg(position) AS position
    FROM organic_keywords JOIN week_days USING (store_id, report_date)
    WHERE query IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, query,
       CASE WHEN p.period IS NULL THEN 'new' WHEN c.period IS NULL THEN 'lost' ELSE 'kept' END AS status,
       coalesce(c.clicks, 0)::BIGINT AS current_clicks, coalesce(p.clicks, 0)::BIGINT AS previous_clicks,
       coalesce(c.impressions, 0)::BIGINT AS current_impressions,
       coalesce(p.impressions, 0)::BIGINT AS previous_impressions,
       c.position AS current_position, p.position AS previous_position,
       if(abs(p.position - c.position) < 0.000001, 0, p.position - c.position) AS positions_gained
FROM (FROM weekly WHERE period = 'current') c
FULL JOIN (FROM weekly WHERE period = 'previous') p USING (store_id, query)

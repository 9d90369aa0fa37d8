-- uses: organic_keywords, week_days
SELECT store_id, query, page,
       coalesce(sum(s.impressions), 0)::BIGINT AS impressions,
       coalesce(sum(s.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(s.clicks) / nullif(sum(s.impressions), 0), 0) AS ctr,
       avg(position) AS position
FROM organic_keywords s JOIN week_days USING (store_id, report_date)
WHERE period = 'current'
GROUP BY ALL

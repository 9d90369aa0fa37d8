-- uses: organic_keywords
SELECT store_id, query, page,
       coalesce(sum(s.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(s.impressions), 0)::BIGINT AS impressions,
       avg(coalesce(ctr, 0)) AS mean_ctr,
       coalesce(sum(s.clicks) / nullif(sum(s.impressions), 0), 0) AS pooled_ctr,
       avg(coalesce(position, 0)) AS mean_position,
       coalesce(sum(position * s.impressions) / nullif(sum(s.impressions), 0), 0) AS weighted_position,
       avg(position) AS known_position,
       count(DISTINCT report_date) AS active_days
FROM organic_keywords s
GROUP BY ALL

-- uses: organic_keywords
SELECT store_id,
       CASE WHEN grouping(country) = 0 AND grouping(device) = 0 THEN 'country_device'
            WHEN grouping(country) = 0 THEN 'country'
            WHEN grouping(device) = 0 THEN 'device'
            ELSE 'store' END AS segment_level,
       country, device,
       coalesce(sum(s.impressions), 0)::BIGINT AS impressions,
       coalesce(sum(s.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(s.clicks) / nullif(sum(s.impressions), 0), 0) AS ctr,
       coalesce(sum(s.position * s.impressions) / nullif(sum(s.impressions), 0), 0) AS position,
       count(DISTINCT query) AS query_count
FROM organic_keywords s
GROUP BY store_id, CUBE (country, device)

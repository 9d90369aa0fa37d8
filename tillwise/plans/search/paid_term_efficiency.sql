-- uses: paid_keywords
SELECT *, coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
       coalesce(conversions / nullif(clicks, 0), 0) AS cvr,
       coalesce(conversion_value / nullif(cost, 0), 0) AS roas,
       coalesce(cost / nullif(conversions, 0), 0) AS cpa,
       conversions < 1 AND cost >= greatest(50, median(cost::DOUBLE) OVER (PARTITION BY store_id)) AS wasteful
FROM (SELECT store_id, search_term, keyword, count(DISTINCT ad_group_id) AS ad_groups,
             coalesce(sum(impressions), 0)::BIGINT AS impressions,
             coalesce(sum(clicks), 0)::BIGINT AS clicks,
             coalesce(sum(cost), 0)::DECIMAL(28, 6) AS cost,
             coalesce(sum(conversions), 0)::DECIMAL(28, 6) AS conversions,
             coalesce(sum(conversion_value), 0)::DECIMAL(28, 6) AS conversion_value
      FROM paid_keywords
      GROUP BY ALL)

-- uses: organic_keywords, paid_keywords
SELECT store_id, keyword,
       CASE WHEN p.store_id IS NULL THEN 'organic_only' WHEN o.store_id IS NULL THEN 'paid_only'
            ELSE 'both' END AS coverage,
       coalesce(o.impressions, 0)::BIGINT AS seo_impressions,
       coalesce(o.clicks, 0)::BIGINT AS seo_clicks,
       coalesce(weight / nullif(o.impressions, 0), 0) AS seo_position,
       coalesce(p.clicks, 0)::BIGINT AS ad_clicks,
       coalesce(cost, 0)::DECIMAL(28, 6) AS ad_cost,
       coalesce(conversions, 0)::DECIMAL(28, 6) AS ad_conversions,
       coalesce(ad_clicks / nullif(ad_clicks + seo_clicks, 0), 0) AS paid_click_share
FROM (SELECT store_id, keyword, sum(impressions) AS impressions, sum(clicks) AS clicks,
             sum(position * impressions) AS weight
      FROM organic_keywords GROUP BY ALL) o
FULL JOIN (SELECT store_id, keyword, sum(clicks) AS clicks, sum(cost) AS cost, sum(conversions) AS conversions
           FROM paid_keywords GROUP BY ALL) p USING (store_id, keyword)
WHERE keyword <> ''

-- uses: organic_keywords, paid_keywords
SELECT o.*,
       EXISTS (FROM paid_keywords p WHERE p.store_id = o.store_id AND p.keyword = o.keyword) AS paid_coverage
FROM (SELECT store_id, keyword, query, page,
             coalesce(sum(impressions), 0)::BIGINT AS impressions,
             coalesce(sum(clicks), 0)::BIGINT AS clicks,
             avg(coalesce(ctr, 0)) AS ctr, avg(coalesce(position, 0)) AS position
      FROM organic_keywords
      GROUP BY ALL) o

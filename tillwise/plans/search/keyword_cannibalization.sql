-- uses: organic_keywords
WITH competing AS (
    SELECT store_id, keyword, split_part(page, '#', 1) AS url, sum(impressions) AS seen,
           coalesce(sum(clicks), 0) AS clicked
    FROM organic_keywords
    WHERE keyword <> '' AND url <> ''
    GROUP BY ALL
    HAVING seen > 0
)
SELECT store_id, keyword, count(*) AS page_count, sum(seen)::BIGINT AS impressions,
       sum(clicked)::BIGINT AS clicks,
       list(url ORDER BY seen DESC, url)[1] AS lead_page,
       list(url ORDER BY seen DESC, url)[2] AS second_page,
       max(seen) / sum(seen) AS lead_share
FROM competing
GROUP BY ALL
HAVING count(*) >= 2

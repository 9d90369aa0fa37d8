-- uses: organic_keywords, week_days, classify_query_intent
WITH queries AS (
    SELECT store_id, query, coalesce(sum(impressions), 0) AS seen, coalesce(sum(clicks), 0) AS clicked,
           avg(position) AS place
    FROM organic_keywords JOIN week_days USING (store_id, report_date)
    WHERE period = 'current'
    GROUP BY ALL
)
SELECT q.store_id, row_number() OVER (PARTITION BY q.store_id ORDER BY sum(seen) DESC, intent)::INT AS ord,
       intent, sum(seen)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks,
       coalesce(sum(clicked) / nullif(sum(seen), 0), 0) AS ctr, avg(place) AS position,
       CASE WHEN intent = 'brand' THEN 'defend_brand'
            WHEN intent IN ('category_a', 'category_b') THEN 'build_content'
            ELSE 'screen_relevance' END AS action
FROM queries q
JOIN classify_query_intent i ON i.store_id = q.store_id AND i.query IS NOT DISTINCT FROM q.query
GROUP BY q.store_id, intent

-- uses: organic_keywords
WITH RECURSIVE links AS (
    SELECT store_id, keyword, split_part(page, '#', 1) AS url, sum(clicks) AS clicks
    FROM organic_keywords
    WHERE clicks > 0 AND keyword <> '' AND url <> ''
    GROUP BY ALL
), neighbours AS (
    SELECT DISTINCT store_id, a.url, b.url AS other FROM links a JOIN links b USING (store_id, keyword)
), reached AS (
    SELECT store_id, url, min(keyword) AS label FROM links GROUP BY ALL
    UNION
    SELECT store_id, other, label FROM reached JOIN neighbours USING (store_id, url)
), labelled AS (
    FROM links JOIN (SELECT store_id, url, min(label) AS topic FROM reached GROUP BY ALL) USING (store_id, url)
)
SELECT DISTINCT store_id, keyword, topic, topic_keywords, topic_pages, topic_clicks
FROM labelled
JOIN (SELECT store_id, topic, count(DISTINCT keyword) AS topic_keywords, count(DISTINCT url) AS topic_pages,
             sum(clicks)::BIGINT AS topic_clicks
      FROM labelled GROUP BY ALL) USING (store_id, topic)

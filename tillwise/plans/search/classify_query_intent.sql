-- uses: organic_keywords
WITH terms AS (
    SELECT store_id, 1 AS precedence, 'brand' AS intent, unnest(brand_terms) AS term FROM stores
    UNION ALL SELECT store_id, 2, 'category_a', unnest(category_a_terms) FROM stores
    UNION ALL SELECT store_id, 3, 'category_b', unnest(category_b_terms) FROM stores
    UNION ALL SELECT store_id, 4, 'low_relevance', unnest(low_relevance_terms) FROM stores
)
SELECT q.store_id, query, keyword, coalesce(arg_min(intent, precedence), 'generic') AS intent
FROM (SELECT DISTINCT store_id, query, keyword FROM organic_keywords) q
LEFT JOIN terms t ON t.store_id = q.store_id AND term <> '' AND contains(lower(query), lower(term))
GROUP BY q.store_id, query, keyword

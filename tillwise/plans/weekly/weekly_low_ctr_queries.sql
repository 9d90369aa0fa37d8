-- uses: weekly_search_rollup
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY impressions DESC, query, page)::INT AS ord,
       query, page, if(length(page) > 68, left(page, 65) || '...', page) AS page_label,
       impressions, clicks, ctr, position
FROM weekly_search_rollup
WHERE impressions >= 50 AND ctr < 0.02
QUALIFY ord <= 8

-- Every URL spelling of a store, cleaned with its base (url) and without (unbased_url).
WITH spellings AS (
    SELECT store_id, landing_page AS raw_url FROM landing_traffic
    UNION SELECT store_id, landing_page FROM funnel_events
    UNION SELECT store_id, landing_page_url FROM ad_pages
    UNION SELECT store_id, page FROM organic_search
    UNION SELECT store_id, landing_site FROM store_orders
), pieces AS (
    SELECT store_id, raw_url,
           coalesce(rtrim(site_base_url, '/'), '') AS base,
           regexp_replace(coalesce(raw_url, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped,
           regexp_replace(split_part(stripped, '#', 1), '^([^?]*)\?$', '\1') AS text,
           regexp_extract(text, '^([A-Za-z][A-Za-z0-9+.-]*)://[^/?]', 1) AS scheme,
           string_split(split_part(text, '?', 1), '/') AS segments
    FROM spellings LEFT JOIN stores USING (store_id)
), paths AS (
    SELECT *,
           list_reduce(list_prepend('', segments), lambda done, segment: CASE
               WHEN segment IN ('', '.') THEN done
               WHEN segment = '..' THEN regexp_replace(done, '/[^/]*$', '')
               ELSE done || '/' || segment END)
           || if(segments[-1] IN ('', '.', '..'), '/', '')
           || regexp_extract(text, '(?s)\?.*') AS path
    FROM pieces
)
SELECT store_id, raw_url,
       CASE WHEN stripped = '' THEN ''
            WHEN scheme <> '' THEN lower(scheme) || substr(text, length(scheme) + 1)
            WHEN starts_with(text, '/') THEN path
            ELSE text END AS unbased_url,
       if(stripped = '' OR scheme <> '' OR base = '', unbased_url, base || path) AS url
FROM paths

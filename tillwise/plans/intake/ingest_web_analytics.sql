-- uses: ok_responses
WITH records AS (
    SELECT store_id, feed, unnest(json_extract(document, '$.rows[*]')) AS entry
    FROM ok_responses
    WHERE feed IN ('channel_traffic', 'landing_traffic', 'funnel_events')
    QUALIFY count(DISTINCT feed) OVER (PARTITION BY store_id) = 3
), fields AS (
    SELECT store_id, feed,
           if(feed = 'landing_traffic', NULL, entry ->> '$.dimension_values[0].value') AS day,
           if(feed = 'channel_traffic', entry ->> '$.dimension_values[1].value', NULL) AS channel,
           CASE feed WHEN 'landing_traffic' THEN entry ->> '$.dimension_values[0].value'
                     WHEN 'funnel_events' THEN entry ->> '$.dimension_values[1].value' END AS landing_page,
           if(feed = 'funnel_events', entry ->> '$.dimension_values[2].value', NULL) AS event_name,
           [trim(metric ->> 'value') FOR metric IN json_extract(entry, '$.metric_values[*]')] AS texts,
           [if(regexp_full_match(item, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
               try_cast(item AS DECIMAL(38, 26)), NULL) FOR item IN texts] AS metrics
    FROM records
), pieces AS (
    SELECT fields.*, coalesce(rtrim(site_base_url, '/'), '') AS base,
           regexp_replace(coalesce(landing_page, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped,
           regexp_replace(split_part(stripped, '#', 1), '^([^?]*)\?$', '\1') AS text,
           regexp_extract(text, '^([A-Za-z][A-Za-z0-9+.-]*)://[^/?]', 1) AS scheme,
           string_split(split_part(text, '?', 1), '/') AS segments,
           feed <> 'funnel_events' AS is_visit
    FROM fields LEFT JOIN stores USING (store_id)
)
SELECT store_id, feed,
       CASE WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')::DATE END AS report_date,
       channel, landing_page,
       CASE WHEN feed = 'channel_traffic' THEN NULL
            WHEN stripped = '' THEN ''
            WHEN scheme <> '' THEN lower(scheme) || substr(text, length(scheme) + 1)
            WHEN base = '' AND NOT starts_with(text, '/') THEN text
            ELSE base || list_reduce(list_prepend('', segments), lambda done, segment: CASE
                             WHEN segment IN ('', '.') THEN done
                             WHEN segment = '..' THEN regexp_replace(done, '/[^/]*$', '')
                             ELSE done || '/' || segment END)
                 || if(segments[-1] IN ('', '.', '..'), '/', '') || regexp_extract(text, '(?s)\?.*')
       END AS landing_page_url,
       event_name,
       if(is_visit, trunc(coalesce(metrics[1], 0)), NULL)::BIGINT AS sessions,
       if(is_visit, trunc(coalesce(metrics[2], 0)), NULL)::BIGINT AS engaged_sessions,
       if(is_visit, coalesce(metrics[3], 0), NULL)::DECIMAL(18, 6) AS conversions,
       if(is_visit, trunc(coalesce(metrics[4], 0)), NULL)::BIGINT AS ecommerce_purchases,
       if(is_visit, coalesce(metrics[5], 0), NULL)::DECIMAL(18, 6) AS total_revenue,
       if(is_visit, NULL, trunc(coalesce(metrics[1], 0)))::BIGINT AS event_count
FROM pieces
WHERE is_visit OR event_name IN ('add_to_cart', 'begin_checkout')

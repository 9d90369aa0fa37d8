-- uses: judged_responses
WITH records AS (
    SELECT response_id, store_id, attempt, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS record_no
    FROM (SELECT *, json_extract(document, '$.rows[*]') AS entries
          FROM judged_responses WHERE feed = 'organic_search')
)
SELECT response_id, record_no, store_id, attempt,
       CASE WHEN regexp_full_match(entry ->> '$.keys[0]', '\d{4}-\d\d-\d\d')
            THEN try_cast(entry ->> '$.keys[0]' AS DATE) END AS report_date,
       coalesce(entry ->> '$.keys[1]', '') AS page,
       coalesce(entry ->> '$.keys[2]', '') AS query,
       coalesce(entry ->> '$.keys[3]', '') AS country,
       coalesce(entry ->> '$.keys[4]', '') AS device,
       coalesce(try_cast(entry ->> 'clicks' AS BIGINT), 0) AS clicks,
       coalesce(try_cast(entry ->> 'impressions' AS BIGINT), 0) AS impressions,
       coalesce(nullif(try_cast(entry ->> 'ctr' AS DOUBLE), 'NaN'), 0) AS ctr,
       coalesce(nullif(try_cast(entry ->> 'position' AS DOUBLE), 'NaN'), 0) AS position
FROM records

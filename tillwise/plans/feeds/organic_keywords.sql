-- The search feed with each query's keyword, and with null for NaN.
SELECT * REPLACE (if(isnan(ctr), NULL, ctr) AS ctr, if(isnan(position), NULL, position) AS position),
       lower(regexp_replace(query, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS keyword
FROM organic_search

-- uses: judged_responses, acquisition_gate
WITH failures AS (
    SELECT store_id, feed, attempt, response_id, http_status,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status = 401 THEN 'authentication'
                WHEN http_status = 403 THEN 'permission'
                WHEN http_status = 429 THEN 'quota'
                WHEN http_status // 100 = 5 THEN 'server_error'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'provider_error'
                ELSE 'broken_body' END AS reason
    FROM judged_responses
    WHERE document IS NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, feed, attempt ORDER BY page_no, response_id) = 1
    UNION ALL BY NAME
    SELECT store_id, feed, 'not_fetched' AS reason FROM acquisition_gate WHERE status = 'missing'
)
SELECT failures.*,
       CASE WHEN failures.attempt < gate.attempt THEN 'none'
            WHEN reason = 'not_fetched' THEN 'fetch'
            WHEN reason IN ('authentication', 'permission') THEN 'authorize'
            WHEN reason IN ('http_error', 'provider_error') OR failures.attempt >= 3 THEN 'repair'
            ELSE 'retry' END AS action,
       action <> 'none' AND feed NOT IN ('ad_terms', 'ad_pages') AS blocks_report
FROM failures JOIN acquisition_gate gate USING (store_id, feed)

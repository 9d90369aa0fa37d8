-- uses: judged_responses
WITH latest AS (
    FROM judged_responses QUALIFY attempt = max(attempt) OVER (PARTITION BY store_id, feed)
), statuses AS (
    SELECT store_id, feed, max(attempt) AS attempt, count(response_id) AS responses,
           count(response_id) - count(document) AS bad_responses,
           CASE WHEN responses = 0 THEN 'missing' WHEN bad_responses > 0 THEN 'failed' ELSE 'ok' END AS status
    FROM (SELECT store_id, unnest(['channel_traffic', 'landing_traffic', 'funnel_events', 'organic_search',
                                   'ad_group_days', 'store_orders', 'ad_terms', 'ad_pages']) AS feed
          FROM (SELECT store_id FROM stores UNION SELECT store_id FROM api_responses))
    LEFT JOIN latest USING (store_id, feed)
    GROUP BY store_id, feed
)
SELECT *, count(*) FILTER (status = 'ok' AND feed NOT IN ('ad_terms', 'ad_pages'))
          OVER (PARTITION BY store_id) = 6 AS store_passed
FROM statuses

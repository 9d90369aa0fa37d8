-- Every day that a successful fetch asked for.
-- uses: ok_responses
SELECT store_id, feed, unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE AS report_date
FROM ok_responses
GROUP BY store_id, feed

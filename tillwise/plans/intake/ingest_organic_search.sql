-- uses: stream_search_ingest, ok_responses
SELECT * EXCLUDE (response_id, record_no, attempt)
FROM stream_search_ingest
WHERE response_id IN (SELECT response_id FROM ok_responses)

-- The responses of the latest attempts that succeeded.
-- uses: judged_responses, acquisition_gate
FROM judged_responses
SEMI JOIN (FROM acquisition_gate WHERE status = 'ok') USING (store_id, feed, attempt)

-- Every response once; its body is given as JSON in document if it is good.
SELECT * EXCLUDE (parsed),
       CASE WHEN http_status = 200 AND json_type(parsed) = 'OBJECT'
                 AND coalesce(json_array_length(parsed, '$.errors'), 0) = 0
            THEN parsed END AS document
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS parsed FROM api_responses)

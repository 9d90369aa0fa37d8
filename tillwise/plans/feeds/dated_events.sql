-- The funnel events with their dates parsed.
SELECT * REPLACE (CASE WHEN regexp_full_match(report_date, '\d{8}')
                       THEN try_strptime(report_date, '%Y%m%d')::DATE END AS report_date)
FROM funnel_events

-- The fourteen days of every store's aligned weeks.
-- uses: aligned_period
SELECT store_id, report_date, if(report_date >= current_start, 'current', 'previous') AS period
FROM (SELECT *, previous_start + unnest(range(14))::INT AS report_date FROM aligned_period)

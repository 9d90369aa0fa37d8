-- One row per store with the current (c) and the previous (p) week's summary.
-- uses: period_summary
SELECT c.store_id, c, p
FROM period_summary c JOIN period_summary p ON c.store_id = p.store_id
WHERE c.period = 'current' AND p.period = 'previous'

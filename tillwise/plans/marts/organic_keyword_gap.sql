-- uses: paid_coverage
SELECT * EXCLUDE (paid_coverage)
FROM paid_coverage c
WHERE position BETWEEN 4 AND 20 AND NOT c.paid_coverage

-- uses: paid_term_efficiency
SELECT * EXCLUDE (keyword, ad_groups, wasteful), keyword
FROM paid_term_efficiency
WHERE conversions >= 1 OR roas >= 2

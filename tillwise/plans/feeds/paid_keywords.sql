-- The paid search terms with their keywords.
SELECT *, lower(regexp_replace(search_term, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS keyword
FROM ad_terms

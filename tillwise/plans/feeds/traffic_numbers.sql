-- Every readable measure text of the traffic feed, as a count and as an amount.
SELECT text,
       trunc(try_cast(trim(text) AS DECIMAL(38, 20)))::BIGINT AS whole,
       try_cast(trim(text) AS DECIMAL(18, 6)) AS amount
FROM (SELECT DISTINCT
             unnest([sessions, engaged_sessions, conversions, ecommerce_purchases, total_revenue]) AS text
      FROM channel_traffic)
WHERE regexp_full_match(trim(text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND abs(try_cast(trim(text) AS DOUBLE)) < 1e12

-- uses: ok_responses
SELECT store_id, nullif(edge ->> '$.node.createdAt', '') AS created_at,
       CASE WHEN regexp_matches(created_at, '^\d{4}-\d\d-\d\d')
            THEN try_cast(left(created_at, 10) AS DATE) END AS order_date,
       nullif(edge ->> '$.node.id', '') AS order_id,
       nullif(edge ->> '$.node.name', '') AS order_name,
       nullif(edge ->> '$.node.currentTotalPriceSet.shopMoney.currencyCode', '') AS currency,
       coalesce(try_cast(edge ->> '$.node.currentSubtotalPriceSet.shopMoney.amount' AS DECIMAL(18, 6)), 0)
           AS subtotal_price,
       coalesce(try_cast(edge ->> '$.node.currentTotalPriceSet.shopMoney.amount' AS DECIMAL(18, 6)), 0)
           AS total_price,
       coalesce(try_cast(edge ->> '$.node.currentTotalTaxSet.shopMoney.amount' AS DECIMAL(18, 6)), 0)
           AS total_tax,
       nullif(edge ->> '$.node.displayFinancialStatus', '') AS financial_status,
       nullif(edge ->> '$.node.displayFulfillmentStatus', '') AS fulfillment_status,
       nullif(edge ->> '$.node.sourceName', '') AS source_name,
       nullif(edge ->> '$.node.landingPageUrl', '') AS landing_site,
       nullif(edge ->> '$.node.referrerUrl', '') AS referring_site
FROM (SELECT store_id, unnest(json_extract(document, '$.data.orders.edges[*]')) AS edge
      FROM ok_responses
      WHERE feed = 'store_orders')

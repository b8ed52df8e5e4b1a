-- Every current line, flagged by whether its exact barcode is in the catalog.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
)
SELECT c.LINE_ID, c.EAN_REGULAR,
       EXISTS (SELECT 1 FROM product_catalog p WHERE p.EAN_REGULAR = c.EAN_REGULAR) AS NA_BASE
FROM cur c

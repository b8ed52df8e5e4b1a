-- Barcodes outside the catalog: first sighting, current lines and value.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
)
, unknown AS (
    SELECT DISTINCT EAN_REGULAR FROM sell_out s
    WHERE EAN_REGULAR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.EAN_REGULAR = s.EAN_REGULAR)
)
SELECT u.EAN_REGULAR,
       (SELECT min(LOADED_AT) FROM sell_out s WHERE s.EAN_REGULAR = u.EAN_REGULAR) AS PRIMEIRA_VEZ,
       (SELECT count(*) FROM cur c WHERE c.EAN_REGULAR = u.EAN_REGULAR) AS LINHAS,
       CAST(coalesce((SELECT sum(CAST(coalesce(round_even(c.VLR_VENDA * 100, 0) / 100, 0) AS DECIMAL(18,2))) FROM cur c WHERE c.EAN_REGULAR = u.EAN_REGULAR), 0) AS DECIMAL(38,2)) AS VENDA
FROM unknown u

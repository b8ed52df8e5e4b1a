-- Per month, sales whose barcode is outside the catalog and their share.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
),
cal AS (SELECT * FROM cur WHERE MES_NUM BETWEEN 1 AND 12)
, f AS (
    SELECT c.*, CAST(coalesce(round_even(c.VLR_VENDA * 100, 0) / 100, 0) AS DECIMAL(18,2)) AS VENDA,
           NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.EAN_REGULAR = c.EAN_REGULAR) AS fora
    FROM cal c
)
SELECT ANO, MES_NUM, count(*) FILTER (WHERE fora) AS LINHAS_FORA,
       CAST(coalesce(sum(VENDA) FILTER (WHERE fora), 0) AS DECIMAL(38,2)) AS VENDA_FORA,
       count(DISTINCT EAN_REGULAR) FILTER (WHERE fora) AS EANS_FORA,
       CASE WHEN sum(VENDA) <> 0 THEN CAST(coalesce(sum(VENDA) FILTER (WHERE fora), 0) AS DOUBLE) / CAST(sum(VENDA) AS DOUBLE) END AS PARTICIPACAO
FROM f GROUP BY ANO, MES_NUM

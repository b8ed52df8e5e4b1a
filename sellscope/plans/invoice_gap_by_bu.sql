-- Sold against invoiced value per BU and month.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
),
cal AS (SELECT * FROM cur WHERE MES_NUM BETWEEN 1 AND 12),
first_cat AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY EAN_REGULAR ORDER BY SOURCE_FILE, SOURCE_ROW) AS rn
        FROM product_catalog WHERE EAN_REGULAR IS NOT NULL
    ) r WHERE rn = 1
),
lines AS (
    SELECT l.*, u.BU, CAST(coalesce(round_even(l.VLR_VENDA * 100, 0) / 100, 0) AS DECIMAL(18,2)) AS VENDA,
           CAST(coalesce(round_even(l.VLR_FATURAMENTO * 100, 0) / 100, 0) AS DECIMAL(18,2)) AS FATURAMENTO
    FROM cal l JOIN first_cat u ON l.EAN_REGULAR = u.EAN_REGULAR
    WHERE u.BU IN ('HC', 'FR', 'BW', 'PC')
)
SELECT BU, ANO, MES_NUM, CAST(sum(VENDA) AS DECIMAL(38,2)) AS VENDA, CAST(sum(FATURAMENTO) AS DECIMAL(38,2)) AS FATURAMENTO,
       CAST(sum(VENDA) - sum(FATURAMENTO) AS DECIMAL(38,2)) AS GAP,
       CASE WHEN sum(VENDA) <> 0 THEN CAST(sum(FATURAMENTO) AS DOUBLE) / CAST(sum(VENDA) AS DOUBLE) END AS TAXA,
       count(*) FILTER (WHERE VLR_VENDA > 0 AND (VLR_FATURAMENTO IS NULL OR VLR_FATURAMENTO = 0)) AS SEM_FATURA
FROM lines GROUP BY BU, ANO, MES_NUM

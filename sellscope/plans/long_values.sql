-- Sold and invoiced value per buyer, BU and month, long form.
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
),
lv AS (
    SELECT CNPJ, BU, ANO, MES_NUM, 'VENDA' AS TIPO_VLR, CAST(sum(VENDA) AS DECIMAL(38,2)) AS VALOR FROM lines GROUP BY ALL
    UNION ALL
    SELECT CNPJ, BU, ANO, MES_NUM, 'FATURAMENTO', CAST(sum(FATURAMENTO) AS DECIMAL(38,2)) FROM lines GROUP BY ALL
)
SELECT CNPJ, BU, ANO, MES_NUM, TIPO_VLR, VALOR FROM lv

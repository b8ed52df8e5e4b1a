-- Invoiced revenue per BU and month at its close against today's value.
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
, v AS (SELECT DISTINCT * FROM sell_out WHERE MES_NUM BETWEEN 1 AND 12),
snap AS (
    SELECT v.*, u.BU FROM v JOIN first_cat u ON u.EAN_REGULAR = v.EAN_REGULAR
    WHERE u.BU IN ('HC', 'FR', 'BW', 'PC')
      AND v.LOADED_AT < (make_timestamptz(CAST(v.ANO AS BIGINT), CAST(v.MES_NUM AS BIGINT), 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH + INTERVAL 40 DAY)
      AND NOT EXISTS (SELECT 1 FROM sell_out w WHERE w.LINE_ID = v.LINE_ID AND w.LOADED_AT > v.LOADED_AT
                      AND w.LOADED_AT < (make_timestamptz(CAST(v.ANO AS BIGINT), CAST(v.MES_NUM AS BIGINT), 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH + INTERVAL 40 DAY))
), closed AS (SELECT BU, ANO, MES_NUM, CAST(sum(CAST(coalesce(round_even(VLR_FATURAMENTO * 100, 0) / 100, 0) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS c FROM snap GROUP BY ALL),
atual AS (SELECT BU, ANO, MES_NUM, CAST(sum(FATURAMENTO) AS DECIMAL(38,2)) AS a FROM lines GROUP BY ALL)
SELECT coalesce(c.BU, a.BU) AS BU, coalesce(c.ANO, a.ANO) AS ANO, coalesce(c.MES_NUM, a.MES_NUM) AS MES_NUM,
       CAST(coalesce(c.c, 0) AS DECIMAL(38,2)) AS NO_FECHAMENTO, CAST(coalesce(a.a, 0) AS DECIMAL(38,2)) AS ATUAL,
       CAST(coalesce(a.a, 0) - coalesce(c.c, 0) AS DECIMAL(38,2)) AS DIFERENCA
FROM closed c FULL OUTER JOIN atual a ON a.BU = c.BU AND a.ANO = c.ANO AND a.MES_NUM = c.MES_NUM

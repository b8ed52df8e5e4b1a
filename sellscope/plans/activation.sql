-- Activation of every store, enabled BU, month with lines and value type.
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
stores AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CNPJ ORDER BY SOURCE_ROW) AS rn FROM store_registry WHERE CNPJ IS NOT NULL
    ) r WHERE rn = 1
),
store_bus AS (
    SELECT CNPJ, 'HC' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE HC = 1
    UNION ALL
    SELECT CNPJ, 'FR' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE FR = 1
    UNION ALL
    SELECT CNPJ, 'BW' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE BPC = 1
    UNION ALL
    SELECT CNPJ, 'PC' AS BU, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, GRUPO FROM stores WHERE BPC = 1
),
pstores AS (SELECT CNPJ, BU, CNPJ_REDE, upper(regexp_replace(TIPO, '^\s+|\s+$', '', 'g')) AS TIPO, CLASSIFICACAO_PDV, GRUPO FROM store_bus),
mins AS (
    SELECT BU, META_POSITIVADA FROM (
        SELECT BU, coalesce(CAST(trunc(VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA) AS BIGINT), 0) AS META_POSITIVADA,
               row_number() OVER (PARTITION BY BU ORDER BY SOURCE_ROW) AS rn
        FROM activation_minimums WHERE BU IS NOT NULL
    ) r WHERE rn = 1
),
lv AS (
    SELECT CNPJ, BU, ANO, MES_NUM, 'VENDA' AS TIPO_VLR, CAST(sum(VENDA) AS DECIMAL(38,2)) AS VALOR FROM lines GROUP BY ALL
    UNION ALL
    SELECT CNPJ, BU, ANO, MES_NUM, 'FATURAMENTO', CAST(sum(FATURAMENTO) AS DECIMAL(38,2)) FROM lines GROUP BY ALL
),
months AS (SELECT DISTINCT ANO, MES_NUM FROM lines),
act AS (
    SELECT s.CNPJ, s.CNPJ_REDE, s.TIPO, s.CLASSIFICACAO_PDV, s.BU, m.ANO, m.MES_NUM, t.TIPO_VLR,
           CAST(coalesce(v.VALOR, 0) AS DECIMAL(38,2)) AS VALOR, mi.META_POSITIVADA AS META,
           coalesce(v.VALOR, 0) > 0 AND coalesce(v.VALOR, 0) >= coalesce(mi.META_POSITIVADA, 0) AS POSITIVADO
    FROM pstores s CROSS JOIN months m CROSS JOIN (VALUES ('VENDA'), ('FATURAMENTO')) t(TIPO_VLR)
    LEFT JOIN lv v ON v.CNPJ = s.CNPJ AND v.BU = s.BU AND v.ANO = m.ANO AND v.MES_NUM = m.MES_NUM AND v.TIPO_VLR = t.TIPO_VLR
    LEFT JOIN mins mi ON mi.BU = s.BU
)
SELECT CNPJ, CNPJ_REDE, TIPO, CLASSIFICACAO_PDV, BU, ANO, MES_NUM, TIPO_VLR, VALOR, META, POSITIVADO FROM act

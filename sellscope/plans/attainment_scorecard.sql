-- Target attainment and payout tier per KPI, BU and month.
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
),
monthly AS (
    SELECT BU, 'VENDA' AS TIPO_VLR, ANO, MES_NUM, CAST(sum(VENDA) AS DECIMAL(38,2)) AS VALOR FROM lines GROUP BY ALL
    UNION ALL
    SELECT BU, 'FATURAMENTO', ANO, MES_NUM, CAST(sum(FATURAMENTO) AS DECIMAL(38,2)) FROM lines GROUP BY ALL
),
ytd AS (
    SELECT BU, TIPO_VLR, ANO, MES_NUM, VALOR,
           CAST(sum(VALOR) OVER (PARTITION BY BU, TIPO_VLR, ANO ORDER BY MES_NUM) AS DECIMAL(38,2)) AS YTD
    FROM monthly
),
wcov AS (
    SELECT BU, ANO, MES_NUM, TIPO_VLR,
           count(DISTINCT CASE WHEN POSITIVADO AND TIPO = 'PONDERADA' THEN coalesce(CNPJ_REDE, CNPJ) END) AS N
    FROM act GROUP BY ALL
),
rcov AS (
    SELECT p.BU, p.TIPO_VLR, p.ANO, p.MES_NUM,
           (SELECT count(DISTINCT a.CNPJ) FROM act a
            WHERE a.BU = p.BU AND a.TIPO_VLR = p.TIPO_VLR AND a.POSITIVADO AND a.TIPO = 'NUMERICA'
              AND (a.ANO * 12 + a.MES_NUM) IN (p.ANO * 12 + p.MES_NUM, p.ANO * 12 + p.MES_NUM - 1)) AS N
    FROM (SELECT DISTINCT BU, TIPO_VLR, ANO, MES_NUM FROM act) p
),
items AS (
    SELECT CNPJ, EAN_REGULAR, ANO, MES_NUM, CAST(sum(coalesce(QUANTIDADE, 0)) AS BIGINT) AS UNIDADES,
           sum(coalesce(QUANTIDADE, 0)) >= 3 AS ATIVADO
    FROM cal WHERE CNPJ IS NOT NULL AND EAN_REGULAR IS NOT NULL GROUP BY ALL
),
focus AS (
    SELECT DISTINCT v AS k FROM (
        SELECT regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g') AS v FROM focus_skus
        UNION ALL
        SELECT regexp_replace(OUTROS_EANS_VALIDOS, '^\s+|\s+$', '', 'g') FROM focus_skus
    ) u
),
cats AS (SELECT DISTINCT regexp_replace(PPA, '^\s+|\s+$', '', 'g') AS k FROM focus_categories),
enriched AS (
    SELECT c.EAN_REGULAR, c.PPA, c.BU, c.SOURCE_FILE, c.SOURCE_ROW,
           CASE WHEN EXISTS (SELECT 1 FROM focus f WHERE f.k IS NOT DISTINCT FROM regexp_replace(c.EAN_REGULAR, '^\s+|\s+$', '', 'g')) THEN 1 ELSE 0 END::BIGINT AS SORTIMENTO,
           CASE WHEN EXISTS (SELECT 1 FROM cats k WHERE k.k IS NOT DISTINCT FROM regexp_replace(c.PPA, '^\s+|\s+$', '', 'g')) THEN 1 ELSE 0 END::BIGINT AS NUMERICA
    FROM product_catalog c
),
barcodes AS (
    SELECT EAN_REGULAR, BU, PPA, SORTIMENTO, NUMERICA FROM (
        SELECT *, row_number() OVER (PARTITION BY EAN_REGULAR ORDER BY SOURCE_FILE, SOURCE_ROW) AS rn
        FROM enriched WHERE EAN_REGULAR IS NOT NULL
    ) r WHERE rn = 1 AND BU IN ('HC', 'FR', 'BW', 'PC')
),
astores AS (SELECT CNPJ, BU FROM pstores WHERE TIPO IS DISTINCT FROM 'ATACADO'),
imonths AS (SELECT DISTINCT ANO, MES_NUM FROM items),
bus AS (SELECT * FROM (VALUES ('HC'), ('FR'), ('BW'), ('PC')) b(BU)),
wsku AS (
    SELECT b.BU, m.ANO, m.MES_NUM, (
        SELECT count(DISTINCT (i.CNPJ, i.EAN_REGULAR)) FROM items i JOIN barcodes c ON c.EAN_REGULAR = i.EAN_REGULAR
        JOIN astores s ON s.CNPJ = i.CNPJ AND s.BU = c.BU
        WHERE i.ATIVADO AND c.SORTIMENTO = 1 AND c.BU = b.BU AND i.ANO = m.ANO AND i.MES_NUM = m.MES_NUM
    ) AS N FROM bus b CROSS JOIN imonths m
),
nppa AS (
    SELECT b.BU, m.ANO, m.MES_NUM, (
        SELECT count(DISTINCT (i.CNPJ, c.PPA)) FROM items i JOIN barcodes c ON c.EAN_REGULAR = i.EAN_REGULAR
        JOIN astores s ON s.CNPJ = i.CNPJ AND s.BU = c.BU
        WHERE i.ATIVADO AND c.NUMERICA = 1 AND c.BU = b.BU AND c.PPA IS NOT NULL
          AND (i.ANO * 12 + i.MES_NUM) IN (m.ANO * 12 + m.MES_NUM, m.ANO * 12 + m.MES_NUM - 1)
    ) AS N FROM bus b CROSS JOIN imonths m
)
, actual AS (
    SELECT 'FATURAMENTO' AS KPI, BU, ANO, MES_NUM, CAST(VALOR AS DECIMAL(38,2)) AS R FROM ytd WHERE TIPO_VLR = 'FATURAMENTO'
    UNION ALL SELECT 'COBERTURA PONDERADA', BU, ANO, MES_NUM, N FROM wcov WHERE TIPO_VLR = 'FATURAMENTO'
    UNION ALL SELECT 'COBERTURA NUMERICA', BU, ANO, MES_NUM, N FROM rcov WHERE TIPO_VLR = 'FATURAMENTO'
    UNION ALL SELECT 'SORTIMENTO PONDERADO', BU, ANO, MES_NUM, N FROM wsku
    UNION ALL SELECT 'SORTIMENTO NUMERICO', BU, ANO, MES_NUM, N FROM nppa
), targets AS (
    SELECT DISTINCT KPI, BU,
           CAST(round_even(GANHO_100 * 100, 0) / 100 AS DECIMAL(18,2)) AS T100,
           CAST(round_even(GANHO_50 * 100, 0) / 100 AS DECIMAL(18,2)) AS T50,
           CAST(round_even(GANHO_30 * 100, 0) / 100 AS DECIMAL(18,2)) AS T30
    FROM kpi_targets
    WHERE BU IS NOT NULL AND KPI IN ('FATURAMENTO', 'COBERTURA PONDERADA', 'COBERTURA NUMERICA', 'SORTIMENTO PONDERADO', 'SORTIMENTO NUMERICO')
), ymonths AS (SELECT DISTINCT ANO, MES_NUM FROM ytd),
grid AS (
    SELECT t.*, m.ANO, m.MES_NUM, CAST(coalesce(a.R, 0) AS DECIMAL(38,2)) AS REALIZADO
    FROM targets t CROSS JOIN ymonths m
    LEFT JOIN actual a ON a.KPI = t.KPI AND a.BU = t.BU AND a.ANO = m.ANO AND a.MES_NUM = m.MES_NUM
)
SELECT KPI, BU, ANO, MES_NUM, T100 AS META, REALIZADO,
       CASE WHEN T100 IS NOT NULL AND T100 <> 0 THEN CAST(REALIZADO AS DOUBLE) / CAST(T100 AS DOUBLE) END AS PCT,
       coalesce(T100 > 0 AND REALIZADO >= T100, false) AS ATINGIDO,
       CAST(CASE WHEN T100 IS NOT NULL AND T100 <> 0 AND REALIZADO >= T100 THEN 100
            WHEN T50 IS NOT NULL AND T50 <> 0 AND REALIZADO >= T50 THEN 50
            WHEN T30 IS NOT NULL AND T30 <> 0 AND REALIZADO >= T30 THEN 30 ELSE 0 END AS BIGINT) AS FAIXA
FROM grid

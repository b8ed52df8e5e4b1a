-- The 50 unregistered buyers with the largest invoiced value.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
),
vc AS (
    SELECT c.CNPJ, EXISTS (SELECT 1 FROM store_registry s WHERE s.CNPJ = c.CNPJ) AS CADASTRADO, count(*) AS LINHAS,
           CAST(sum(CAST(coalesce(round_even(c.VLR_VENDA * 100, 0) / 100, 0) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS VENDA,
           CAST(sum(CAST(coalesce(round_even(c.VLR_FATURAMENTO * 100, 0) / 100, 0) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS FATURAMENTO
    FROM cur c GROUP BY c.CNPJ
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY FATURAMENTO DESC, CNPJ) AS RANK, CNPJ, LINHAS, VENDA, FATURAMENTO
    FROM vc WHERE NOT coalesce(CADASTRADO, false) AND CNPJ IS NOT NULL
) r WHERE RANK <= 50

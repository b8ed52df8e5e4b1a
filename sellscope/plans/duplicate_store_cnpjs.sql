-- Store ids listed twice or more, with their number of distinct versions.
SELECT CNPJ, count(*) AS LINHAS,
       count(DISTINCT (CNPJ_REDE, HC, FR, BPC, TIPO, CLASSIFICACAO_PDV, GRUPO)) AS VERSOES,
       min(SOURCE_ROW) AS PRIMEIRA_LINHA
FROM store_registry WHERE CNPJ IS NOT NULL
GROUP BY CNPJ HAVING count(*) >= 2

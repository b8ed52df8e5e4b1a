-- LINE_IDs sent in more than one version, with how their values changed.
WITH v AS (SELECT DISTINCT * FROM sell_out),
agg AS (
    SELECT LINE_ID, count(*) AS VERSOES, min(LOADED_AT) AS PRIMEIRO, max(LOADED_AT) AS ULTIMO,
           arg_min_null(VLR_FATURAMENTO, LOADED_AT) AS FAT_INICIAL, arg_max_null(VLR_FATURAMENTO, LOADED_AT) AS FAT_FINAL,
           arg_min_null(QUANTIDADE, LOADED_AT) AS QTD_INICIAL, arg_max_null(QUANTIDADE, LOADED_AT) AS QTD_FINAL
    FROM v GROUP BY LINE_ID
), tot AS (SELECT LINE_ID, count(*) AS n FROM sell_out GROUP BY LINE_ID)
SELECT a.LINE_ID, a.VERSOES, tot.n - a.VERSOES AS REPETICOES, a.PRIMEIRO, a.ULTIMO,
       a.FAT_INICIAL, a.FAT_FINAL, a.QTD_INICIAL, a.QTD_FINAL
FROM agg a JOIN tot USING (LINE_ID) WHERE a.VERSOES >= 2

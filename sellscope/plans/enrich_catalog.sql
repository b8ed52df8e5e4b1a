-- Catalog rows marked as focus products and numeric categories.
WITH focus AS (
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
)
SELECT EAN_REGULAR, PPA, BU, SOURCE_FILE, SOURCE_ROW, SORTIMENTO, NUMERICA FROM enriched

-- Barcodes grouped by focus-list links followed to any depth; group = least barcode.
WITH RECURSIVE links AS (
    SELECT NULLIF(regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g'), '') AS src, NULLIF(regexp_replace(piece, '^\s+|\s+$', '', 'g'), '') AS dst
    FROM (SELECT EAN_REGULAR, unnest(string_split(coalesce(OUTROS_EANS_VALIDOS, ''), ';')) AS piece FROM focus_skus) f
), nodes AS (
    SELECT v FROM (
        SELECT NULLIF(regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g'), '') AS v FROM product_catalog
        UNION SELECT src FROM links UNION SELECT dst FROM links
    ) n WHERE v IS NOT NULL
), edges AS (
    SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT dst, src FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
), reach(a, b) AS (
    SELECT v, v FROM nodes
    UNION
    SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b
)
SELECT a AS EAN, min(b) AS GRUPO, count(DISTINCT b) AS TAMANHO FROM reach GROUP BY a

-- with: current_sales current_catalog enriched_rows
WITH c AS (
  SELECT count(*) FILTER (WHERE price < 0) = 0 AS a,
         count(*) FILTER (WHERE current_stock IS NULL OR current_stock < 0) = 0 AS b,
         count(*) FILTER (WHERE category IS NULL) = 0 AS c
  FROM enriched_rows)
SELECT 1 AS line_no,
       CASE WHEN a AND b AND c THEN '✓ ESTADO GENERAL: TODOS LOS TESTS PASARON'
            ELSE '✗ ESTADO GENERAL: ALGUNOS TESTS FALLARON' END AS line FROM c
UNION ALL SELECT 2, '    ' || CASE WHEN a THEN '[OK]' ELSE '[FALLO]' END
          || ' Precios No Negativos: ' || CASE WHEN a THEN '✓ PASÓ' ELSE '✗ FALLÓ' END FROM c
UNION ALL SELECT 3, '    ' || CASE WHEN b THEN '[OK]' ELSE '[FALLO]' END
          || ' Stock Valido: ' || CASE WHEN b THEN '✓ PASÓ' ELSE '✗ FALLÓ' END FROM c
UNION ALL SELECT 4, '    ' || CASE WHEN c THEN '[OK]' ELSE '[FALLO]' END
          || ' Categorias No Nulas: ' || CASE WHEN c THEN '✓ PASÓ' ELSE '✗ FALLÓ' END FROM c

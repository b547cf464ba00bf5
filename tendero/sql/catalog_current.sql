-- with: current_catalog
SELECT * FROM current_catalog

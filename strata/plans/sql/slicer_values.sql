SELECT DISTINCT 'province' AS slicer, province AS value FROM saved
UNION ALL SELECT DISTINCT 'customer_segment', customer_segment FROM saved
UNION ALL SELECT DISTINCT 'price_tier', price_tier FROM saved
UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM calendar WHERE year <> 2020

-- One outcome row per CSV export file.
, lines AS (
    SELECT file_name, line_no, line,
           regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS layout,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM export_lines
),
split_lines AS (SELECT *, line_no > 1 AND text <> '' AS is_data, string_split(text, ',') AS f FROM lines),
checked AS (
    SELECT file_name, line_no, line, layout, text, f, is_data,
           is_data AND CASE layout
              WHEN 'crm_cust_info' THEN coalesce(len(f) = 8
              AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
              AND (f[2] = '' OR length(f[2]) <= 35)
              AND (f[3] = '' OR length(f[3]) <= 100)
              AND (f[4] = '' OR length(f[4]) <= 100)
              AND (f[5] = '' OR length(f[5]) <= 120)
              AND (f[6] = '' OR length(f[6]) <= 20)
              AND (f[7] = '' OR length(f[7]) <= 10)
              AND (f[8] = '' OR (regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND TRY_CAST(f[8] AS TIMESTAMP) IS NOT NULL)), false)
              WHEN 'crm_prd_info' THEN coalesce(len(f) = 9
              AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
              AND (f[2] = '' OR length(f[2]) <= 35)
              AND (f[3] = '' OR length(f[3]) <= 150)
              AND (f[4] = '' OR length(f[4]) <= 50)
              AND (f[5] = '' OR length(f[5]) <= 50)
              AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+([.][0-9]{1,2})?') AND regexp_full_match(regexp_replace(f[6], '^(-?)0+([0-9])', '\1\2'), '-?[0-9]{1,8}([.][0-9]{1,2})?')))
              AND (f[7] = '' OR (regexp_full_match(f[7], '-?[0-9]+([.][0-9]{1,2})?') AND regexp_full_match(regexp_replace(f[7], '^(-?)0+([0-9])', '\1\2'), '-?[0-9]{1,8}([.][0-9]{1,2})?')))
              AND (f[8] = '' OR (regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[8] AS DATE) IS NOT NULL))
              AND (f[9] = '' OR (regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[9] AS DATE) IS NOT NULL)), false)
              WHEN 'crm_sales_details' THEN coalesce(len(f) = 11
              AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))
              AND (f[2] = '' OR length(f[2]) <= 35)
              AND (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
              AND (f[4] = '' OR length(f[4]) <= 35)
              AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL))
              AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+([.][0-9]{1,2})?') AND regexp_full_match(regexp_replace(f[6], '^(-?)0+([0-9])', '\1\2'), '-?[0-9]{1,8}([.][0-9]{1,2})?')))
              AND (f[7] = '' OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND TRY_CAST(f[7] AS TIMESTAMP) IS NOT NULL))
              AND (f[8] = '' OR (regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND TRY_CAST(f[8] AS TIMESTAMP) IS NOT NULL))
              AND (f[9] = '' OR (regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND TRY_CAST(f[9] AS TIMESTAMP) IS NOT NULL))
              AND (f[10] = '' OR length(f[10]) <= 20)
              AND (f[11] = '' OR length(f[11]) <= 20), false)
              WHEN 'erp_cust_info' THEN coalesce(len(f) = 2
              AND (f[1] = '' OR length(f[1]) <= 35)
              AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL)), false)
              WHEN 'erp_locations' THEN coalesce(len(f) = 6
              AND (f[1] = '' OR length(f[1]) <= 35)
              AND (f[2] = '' OR length(f[2]) <= 150)
              AND (f[3] = '' OR length(f[3]) <= 50)
              AND (f[4] = '' OR length(f[4]) <= 10)
              AND (f[5] = '' OR length(f[5]) <= 10)
              AND (f[6] = '' OR length(f[6]) <= 50), false)
              ELSE false END AS valid
    FROM split_lines
),
outcomes AS (
    SELECT file_name, layout, CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_lines,
           CAST(count(*) FILTER (WHERE is_data AND NOT valid) AS BIGINT) AS rejected
    FROM checked GROUP BY file_name, layout
)
SELECT file_name, layout, data_lines, rejected,
       CAST(CASE WHEN rejected <= 10 THEN data_lines - rejected ELSE 0 END AS BIGINT) AS loaded_rows,
       rejected <= 10 AS loaded
FROM outcomes

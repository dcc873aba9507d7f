-- Display title of every finding: kind in words, first letter upper case, then ' · ' and the column.
WITH f AS (SELECT DISTINCT ON (finding_id) * FROM findings ORDER BY finding_id),
t AS (SELECT *, replace(kind, '_', ' ') AS w FROM f)
SELECT finding_id, dataset_id,
       upper(substr(w, 1, 1)) || lower(substr(w, 2)) || CASE WHEN column_name IS NOT NULL AND column_name <> '' THEN ' · ' || column_name ELSE '' END AS title
FROM t

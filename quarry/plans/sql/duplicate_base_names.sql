-- doc, n_files, n_unreadable: base names held by two or more distinct paths
WITH files AS (SELECT DISTINCT path, file_name, body IS NULL AS unreadable FROM doc_files)
SELECT file_name AS doc, count(*) AS n_files, count(*) FILTER (WHERE unreadable) AS n_unreadable
FROM files GROUP BY file_name HAVING count(*) >= 2

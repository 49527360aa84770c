-- Documents per export file, with and without repeats.
SELECT file_name, count(*) AS documents, count(DISTINCT doc) AS distinct_documents FROM purchases GROUP BY file_name

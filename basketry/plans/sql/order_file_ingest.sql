SELECT * EXCLUDE (file_name, verdict), count(*) AS copies
FROM classified_export_lines WHERE verdict = 'accepted' GROUP BY ALL

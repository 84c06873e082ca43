SELECT * FROM {{read_export_files}}
WHERE file_id IN (SELECT file_id FROM {{validate_export_files}} WHERE verdict = 'ok')

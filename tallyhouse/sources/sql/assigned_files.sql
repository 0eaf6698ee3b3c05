-- Every landing file with the feed that claims it, if any.
SELECT file_path, split_part(file_path, '/', -1) AS file_name, source_system, 'bronze.' || name AS table_name,
       field_types, split(field_names, ' ') AS field_names, file_content
FROM landing_files
LEFT JOIN ${feed_list}
       ON starts_with(file_path, path_start) AND ends_with(file_path, '.csv') AND len(split(file_path, '/')) = 2

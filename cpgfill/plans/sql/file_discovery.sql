SELECT path, file_name, substr(file_name, 1, length(file_name) - 4) AS source_sample
FROM input_files WHERE ends_with(file_name, '.bed')

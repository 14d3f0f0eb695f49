-- Files whose name (after the last '/') starts with neither '.' nor '_'.
SELECT file_id, path, dataset, size_bytes, modified_at FROM source_files
WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '.')
           OR starts_with(regexp_extract(path, '[^/]*$'), '_'))

SELECT version_id, version_state, (i - 1)::INT AS position, files[i].label AS label,
       files[i].data_file.persistent_id AS persistent_id, files[i].data_file.filename AS filename,
       files[i].data_file.filesize AS filesize, files[i].data_file.md5 AS md5
FROM dataset_versions, generate_series(1, len(files)) AS t(i)

-- SHA-256 manifest of every annotation file's bytes.
SELECT file_id, path, octet_length(content)::BIGINT AS size_bytes, sha256(content) AS sha256
FROM annotation_files

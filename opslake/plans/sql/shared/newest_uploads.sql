newest_uploads AS (
    SELECT * FROM stored_files
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY uploaded_at DESC, file_id DESC) = 1
)

SELECT operation, row_number() OVER (PARTITION BY operation ORDER BY epoch_seconds DESC, entry_id DESC)::INT AS position,
    entry_id, rtrim(rtrim(epoch_seconds::VARCHAR, '0'), '.') AS epoch_text, outcome, details
FROM operation_log QUALIFY position <= 10

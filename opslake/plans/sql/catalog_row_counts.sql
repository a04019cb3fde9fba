SELECT 'storage' AS database_name, 'object_listings' AS collection_name, count(*) AS row_count FROM object_listings
UNION ALL SELECT 'storage', 'storage_events', count(*) FROM storage_events
UNION ALL SELECT 'storage', 'item_writes', count(*) FROM item_writes
UNION ALL SELECT 'logs', 'operation_log', count(*) FROM operation_log

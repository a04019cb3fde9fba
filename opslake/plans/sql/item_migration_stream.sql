WITH RECURSIVE {{shared/item_states}}
SELECT * EXCLUDE (last_write_id) FROM items WHERE user_id <> ''

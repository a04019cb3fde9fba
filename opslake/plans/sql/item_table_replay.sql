WITH RECURSIVE {{shared/item_states}}
SELECT * FROM items

WITH RECURSIVE {{shared/item_states}}
SELECT statement_no::INT AS statement_no, user_id, email, account_status, created_at, expires_at, credit
FROM items, range(1, 6) AS numbers(statement_no)
WHERE CASE statement_no
    WHEN 1 THEN user_id = 'user-00000001'
    WHEN 2 THEN user_id = 'x'' OR ''1''=''1'
    WHEN 3 THEN account_status = 'active' AND credit >= 100.5
    WHEN 4 THEN email = NULL OR expires_at < 1743465600
    WHEN 5 THEN email <> '''; DROP TABLE users; --?'
END

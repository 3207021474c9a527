SELECT db, table_name, id, after_integers['user_id'] AS user_id, after_strings['status'] AS status,
    after_integers['amount_cents'] AS amount_cents, after_strings['note'] AS note
FROM mysql_rows
WHERE regexp_full_match(db, 'shop_[0-9]+') AND regexp_full_match(table_name, 'order_info_[0-9]+')

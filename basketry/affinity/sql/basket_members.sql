SELECT DISTINCT purchase_key, item_key FROM priced_lines

SELECT item_id, title FROM titles

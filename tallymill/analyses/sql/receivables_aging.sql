-- uses: receivable_items as open_items, open_items_by_age
SELECT * RENAME (party AS customer) FROM open_items_by_age

-- uses: payable_items as open_items, open_items_by_age
SELECT * RENAME (party AS supplier) FROM open_items_by_age

-- uses: landed_responses
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
FROM landed_responses

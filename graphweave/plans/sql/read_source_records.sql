SELECT * FROM entity_rows

SELECT node_id AS id, name AS display_name, 'entity' AS node_type, loaded_at FROM entity_rows
UNION ALL SELECT node_id, name, 'officer', loaded_at FROM officer_rows
UNION ALL SELECT node_id, name, 'intermediary', loaded_at FROM intermediary_rows
UNION ALL SELECT node_id, address, 'address', loaded_at FROM address_rows

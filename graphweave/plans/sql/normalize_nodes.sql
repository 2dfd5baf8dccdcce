SELECT id, display_name, node_type FROM (SELECT node_id AS id, name AS display_name, 'entity' AS node_type, 'entity_rows' AS source_table FROM entity_rows
UNION ALL SELECT node_id, name, 'officer', 'officer_rows' FROM officer_rows
UNION ALL SELECT node_id, name, 'intermediary', 'intermediary_rows' FROM intermediary_rows
UNION ALL SELECT node_id, address, 'address', 'address_rows' FROM address_rows)

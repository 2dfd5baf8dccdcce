SELECT id, source_id, target_id, edge_type, link, status, start_date, end_date, source_label, valid_until FROM graph_edges
WHERE source_id = 30000000001 OR target_id = 30000000001

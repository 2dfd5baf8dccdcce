SELECT e.id AS edge_id, e.edge_type, s.id AS source_id, s.node_type AS source_type, s.display_name AS source_name,
       t.id AS target_id, t.node_type AS target_type, t.display_name AS target_name
FROM graph_edges e JOIN graph_nodes s ON s.id = e.source_id JOIN graph_nodes t ON t.id = e.target_id

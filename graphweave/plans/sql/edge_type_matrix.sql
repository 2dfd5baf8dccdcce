SELECT s.node_type AS source_type, e.edge_type, t.node_type AS target_type, count(*)::BIGINT AS edges
FROM graph_edges e JOIN graph_nodes s ON s.id = e.source_id JOIN graph_nodes t ON t.id = e.target_id
GROUP BY ALL

WITH adj AS (
  SELECT source_id AS seed_id, 'out' AS dir, id AS edge_id, edge_type, source_id, target_id, target_id AS neighbor_id FROM graph_edges
  UNION ALL
  SELECT target_id, 'in', id, edge_type, source_id, target_id, source_id FROM graph_edges
)
SELECT a.seed_id, a.dir AS direction, a.edge_id, a.edge_type, a.source_id, a.target_id,
       n.id AS neighbor_id, n.node_type AS neighbor_type, n.display_name AS neighbor_name
FROM adj a JOIN graph_nodes n ON n.id = a.neighbor_id
WHERE a.seed_id = 10000000001 AND a.dir IN ('out', 'in')

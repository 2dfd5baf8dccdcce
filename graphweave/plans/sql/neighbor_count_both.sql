WITH adj AS (
  SELECT source_id AS seed_id, 'out' AS dir, id AS edge_id, edge_type, source_id, target_id, target_id AS neighbor_id FROM graph_edges
  UNION ALL
  SELECT target_id, 'in', id, edge_type, source_id, target_id, source_id FROM graph_edges
)
SELECT n.node_type, count(*)::BIGINT AS cnt
FROM adj a JOIN graph_nodes n ON n.id = a.neighbor_id
WHERE a.seed_id = 10000000001 AND a.dir IN ('out', 'in') AND n.node_type IS NOT NULL
GROUP BY n.node_type

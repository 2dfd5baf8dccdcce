WITH adj AS (
  SELECT source_id AS seed_id, 'out' AS dir, id AS edge_id, edge_type, source_id, target_id, target_id AS neighbor_id FROM graph_edges
  UNION ALL
  SELECT target_id, 'in', id, edge_type, source_id, target_id, source_id FROM graph_edges
),
pairs AS (SELECT a.seed_id, a.dir, n.node_type FROM adj a JOIN graph_nodes n ON n.id = a.neighbor_id WHERE n.node_type IS NOT NULL),
per AS (SELECT node_type, count(*) AS cnt FROM pairs WHERE seed_id = 10000000001 GROUP BY node_type)
SELECT coalesce(sum(cnt), 0)::BIGINT AS count, coalesce(map_from_entries(list(struct_pack(k := node_type, v := cnt::BIGINT))), MAP {}) AS details FROM per

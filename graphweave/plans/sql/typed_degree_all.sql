WITH adj AS (
  SELECT source_id AS seed_id, 'out' AS dir, id AS edge_id, edge_type, source_id, target_id, target_id AS neighbor_id FROM graph_edges
  UNION ALL
  SELECT target_id, 'in', id, edge_type, source_id, target_id, source_id FROM graph_edges
),
pairs AS (SELECT a.seed_id, a.dir, n.node_type FROM adj a JOIN graph_nodes n ON n.id = a.neighbor_id WHERE n.node_type IS NOT NULL),
per AS (SELECT seed_id, node_type, count(*) AS cnt FROM pairs GROUP BY ALL),
summ AS (SELECT seed_id, sum(cnt)::BIGINT AS count, map_from_entries(list(struct_pack(k := node_type, v := cnt::BIGINT))) AS details FROM per GROUP BY seed_id)
SELECT i.id AS node_id, coalesce(s.count, 0)::BIGINT AS count, coalesce(s.details, MAP {}) AS details
FROM (SELECT DISTINCT id FROM graph_nodes) i LEFT JOIN summ s ON s.seed_id = i.id

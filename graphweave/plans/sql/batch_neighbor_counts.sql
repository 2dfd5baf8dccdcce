WITH adj AS (
  SELECT source_id AS seed_id, 'out' AS dir, id AS edge_id, edge_type, source_id, target_id, target_id AS neighbor_id FROM graph_edges
  UNION ALL
  SELECT target_id, 'in', id, edge_type, source_id, target_id, source_id FROM graph_edges
),
pairs AS (SELECT a.seed_id, a.dir, n.node_type FROM adj a JOIN graph_nodes n ON n.id = a.neighbor_id WHERE n.node_type IS NOT NULL),
req AS (SELECT request_id, CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try_cast(node_ref AS BIGINT) END AS seed_id, direction FROM lookup_requests WHERE direction IN ('out', 'in', 'both')),
per AS (SELECT q.request_id, p.node_type, count(*) AS cnt FROM req q JOIN pairs p ON p.seed_id = q.seed_id
        AND (q.direction = 'both' OR q.direction = p.dir) GROUP BY ALL),
summ AS (SELECT request_id, sum(cnt)::BIGINT AS count, map_from_entries(list(struct_pack(k := node_type, v := cnt::BIGINT))) AS details FROM per GROUP BY request_id)
SELECT q.request_id, q.seed_id, q.direction, coalesce(s.count, 0)::BIGINT AS count, coalesce(s.details, MAP {}) AS details
FROM req q LEFT JOIN summ s ON s.request_id = q.request_id

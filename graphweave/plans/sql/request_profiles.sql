WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY node_type NULLS FIRST, display_name NULLS FIRST, jurisdiction NULLS FIRST, jurisdiction_description NULLS FIRST, country_codes NULLS FIRST, countries NULLS FIRST, incorporation_date NULLS FIRST, status NULLS FIRST, company_type NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, note NULLS FIRST, risk_score NULLS FIRST, first_seen NULLS FIRST, aliases NULLS FIRST, registry NULLS FIRST) AS rn
    FROM graph_nodes) WHERE rn = 1
), adj AS (
  SELECT source_id AS seed_id, 'out' AS dir, id AS edge_id, edge_type, source_id, target_id, target_id AS neighbor_id FROM graph_edges
  UNION ALL
  SELECT target_id, 'in', id, edge_type, source_id, target_id, source_id FROM graph_edges
),
pairs AS (SELECT a.seed_id, a.dir, n.node_type FROM adj a JOIN graph_nodes n ON n.id = a.neighbor_id WHERE n.node_type IS NOT NULL),
req AS (SELECT request_id, CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try_cast(node_ref AS BIGINT) END AS seed_id FROM lookup_requests),
per AS (SELECT q.request_id, p.node_type, count(*) AS cnt FROM req q JOIN pairs p ON p.seed_id = q.seed_id GROUP BY ALL),
summ AS (SELECT request_id, sum(cnt)::BIGINT AS count, map_from_entries(list(struct_pack(k := node_type, v := cnt::BIGINT))) AS details FROM per GROUP BY request_id)
SELECT q.request_id, q.seed_id AS node_id, CASE WHEN c.id IS NULL THEN 0 ELSE 1 END AS found, c.node_type, c.display_name,
       coalesce(s.count, 0)::BIGINT AS count, coalesce(s.details, MAP {}) AS details
FROM req q LEFT JOIN chosen c ON c.id = q.seed_id LEFT JOIN summ s ON s.request_id = q.request_id

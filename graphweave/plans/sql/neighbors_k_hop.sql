WITH steps AS (
  SELECT DISTINCT x, y FROM (
    SELECT source_id AS x, target_id AS y, 'out' AS d FROM graph_edges
    UNION ALL SELECT target_id, source_id, 'in' FROM graph_edges) s
  WHERE d IN ('out', 'in') AND y IN (SELECT id FROM graph_nodes)
),
h1 AS (SELECT DISTINCT y AS id FROM steps WHERE x = 20000000001),
h2 AS (SELECT DISTINCT s.y AS id FROM steps s JOIN h1 ON s.x = h1.id),
h3 AS (SELECT DISTINCT s.y AS id FROM steps s JOIN h2 ON s.x = h2.id)
SELECT id, min(hop)::INTEGER AS hop FROM (
  SELECT id, 1 AS hop FROM h1 UNION ALL SELECT id, 2 FROM h2 UNION ALL SELECT id, 3 FROM h3)
WHERE id <> 20000000001 GROUP BY id

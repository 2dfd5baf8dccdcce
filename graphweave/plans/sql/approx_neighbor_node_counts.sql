WITH ids AS (SELECT DISTINCT id FROM graph_nodes),
pairs AS (
  SELECT DISTINCT a, b FROM (
    SELECT source_id AS a, target_id AS b FROM graph_edges UNION ALL SELECT target_id, source_id FROM graph_edges)
  WHERE b IN (SELECT id FROM ids)
)
SELECT i.id AS node_id, CAST(count(p.b) AS DOUBLE) AS approx_neighbors
FROM ids i LEFT JOIN pairs p ON p.a = i.id GROUP BY i.id

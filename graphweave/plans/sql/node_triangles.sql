WITH links AS (
  SELECT DISTINCT least(source_id, target_id) AS a, greatest(source_id, target_id) AS b FROM graph_edges
  WHERE source_id <> target_id AND source_id IN (SELECT id FROM graph_nodes) AND target_id IN (SELECT id FROM graph_nodes)),
corners AS (
  SELECT unnest([x.a, x.b, y.b]) AS id FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b)
SELECT id, (SELECT count(*) FROM corners c WHERE c.id = n.id) AS triangles FROM (SELECT DISTINCT id FROM graph_nodes) n

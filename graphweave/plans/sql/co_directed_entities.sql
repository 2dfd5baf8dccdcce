WITH mine AS (
  SELECT DISTINCT source_id FROM graph_edges
  WHERE edge_type = 'officer_of' AND target_id = 10000000001
    AND source_id IN (SELECT id FROM graph_nodes WHERE node_type = 'officer'))
SELECT target_id AS entity_id, count(DISTINCT source_id)::BIGINT AS shared_officers
FROM graph_edges
WHERE edge_type = 'officer_of' AND source_id IN (SELECT source_id FROM mine) AND target_id <> 10000000001
  AND target_id IN (SELECT id FROM graph_nodes WHERE node_type = 'entity')
GROUP BY target_id

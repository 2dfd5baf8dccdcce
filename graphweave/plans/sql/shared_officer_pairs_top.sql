WITH serves AS (
  SELECT DISTINCT source_id AS officer, target_id AS entity FROM graph_edges
  WHERE edge_type = 'officer_of' AND source_id IN (SELECT id FROM graph_nodes WHERE node_type = 'officer')
    AND target_id IN (SELECT id FROM graph_nodes WHERE node_type = 'entity')),
pairs AS (
  SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS shared_officers
  FROM serves a JOIN serves b ON a.officer = b.officer AND a.entity < b.entity GROUP BY ALL)
SELECT row_number() OVER (ORDER BY shared_officers DESC, entity_a, entity_b) AS rank, * FROM pairs
QUALIFY rank <= 100

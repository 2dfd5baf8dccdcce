WITH officers AS (SELECT DISTINCT id FROM graph_nodes WHERE node_type = 'officer'),
entities AS (SELECT DISTINCT id FROM graph_nodes WHERE node_type = 'entity'),
addresses AS (SELECT DISTINCT id FROM graph_nodes WHERE node_type = 'address')
SELECT a.source_id AS start_id, count(*)::BIGINT AS paths
FROM graph_edges a JOIN graph_edges b ON b.source_id = a.target_id
WHERE a.edge_type = 'officer_of' AND b.edge_type = 'registered_address'
  AND a.source_id IN (SELECT id FROM officers) AND a.target_id IN (SELECT id FROM entities)
  AND b.target_id IN (SELECT id FROM addresses)
GROUP BY a.source_id

WITH officers AS (SELECT DISTINCT id FROM graph_nodes WHERE node_type = 'officer'),
entities AS (SELECT DISTINCT id FROM graph_nodes WHERE node_type = 'entity'),
links AS (SELECT source_id, target_id FROM graph_edges
          WHERE edge_type = 'officer_of' AND source_id IN (SELECT id FROM officers) AND target_id IN (SELECT id FROM entities))
SELECT l.source_id AS officer_id, count(DISTINCT l.target_id)::BIGINT AS entities,
       (SELECT count(DISTINCT n.jurisdiction) FROM graph_nodes n
         WHERE n.id IN (SELECT target_id FROM links l2 WHERE l2.source_id = l.source_id))::BIGINT AS jurisdictions,
       count(*)::BIGINT AS links
FROM links l GROUP BY l.source_id

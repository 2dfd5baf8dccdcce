WITH ids AS (SELECT DISTINCT id FROM graph_nodes)
SELECT id, source_id, target_id, edge_type,
       CASE WHEN source_id NOT IN (SELECT id FROM ids) AND target_id NOT IN (SELECT id FROM ids) THEN 'both'
            WHEN source_id NOT IN (SELECT id FROM ids) THEN 'source' ELSE 'target' END AS missing_end
FROM graph_edges
WHERE source_id NOT IN (SELECT id FROM ids) OR target_id NOT IN (SELECT id FROM ids)

WITH ids AS (SELECT DISTINCT id FROM graph_nodes),
pairs AS (SELECT source_id, target_id, count(*) AS n FROM graph_edges GROUP BY ALL)
SELECT 'duplicate_node_ids' AS "check", (SELECT count(*) FROM (SELECT id FROM graph_nodes GROUP BY id HAVING count(*) > 1))::BIGINT AS value
UNION ALL SELECT 'repeated_node_rows', ((SELECT count(*) FROM graph_nodes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM graph_nodes)))::BIGINT
UNION ALL SELECT 'null_node_type', (SELECT count(*) FROM graph_nodes WHERE node_type IS NULL)::BIGINT
UNION ALL SELECT 'null_display_name', (SELECT count(*) FROM graph_nodes WHERE display_name IS NULL)::BIGINT
UNION ALL SELECT 'dangling_source', (SELECT count(*) FROM graph_edges WHERE source_id NOT IN (SELECT id FROM ids))::BIGINT
UNION ALL SELECT 'dangling_target', (SELECT count(*) FROM graph_edges WHERE target_id NOT IN (SELECT id FROM ids))::BIGINT
UNION ALL SELECT 'self_loops', (SELECT count(*) FROM graph_edges WHERE source_id = target_id)::BIGINT
UNION ALL SELECT 'parallel_edges', (SELECT coalesce(sum(n), 0) FROM pairs WHERE n > 1)::BIGINT
UNION ALL SELECT 'reciprocal_edges', (SELECT coalesce(sum(p.n), 0) FROM pairs p JOIN pairs q
    ON q.source_id = p.target_id AND q.target_id = p.source_id WHERE p.source_id <> p.target_id)::BIGINT

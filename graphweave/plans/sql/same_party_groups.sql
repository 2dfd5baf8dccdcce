WITH RECURSIVE ids AS (SELECT DISTINCT id FROM graph_nodes),
links AS (SELECT source_id AS a, target_id AS b FROM graph_edges
          WHERE edge_type IN ('same_name_as', 'similar') AND source_id IN (SELECT id FROM ids) AND target_id IN (SELECT id FROM ids)),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(id, other) AS (SELECT id, id FROM ids UNION SELECT r.id, w.b FROM reach r JOIN both_ways w ON w.a = r.other)
SELECT id, min(other) AS group_id, count(*)::BIGINT AS group_size FROM reach GROUP BY id

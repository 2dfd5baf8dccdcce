SELECT id, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM graph_nodes d WHERE d.id = g.id))::BIGINT AS versions
FROM graph_nodes g GROUP BY id HAVING count(*) > 1

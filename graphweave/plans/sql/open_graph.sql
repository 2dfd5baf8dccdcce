SELECT 'nodes' AS table_name, (SELECT count(*) FROM graph_nodes)::BIGINT AS row_count
UNION ALL SELECT 'edges', (SELECT count(*) FROM graph_edges)::BIGINT

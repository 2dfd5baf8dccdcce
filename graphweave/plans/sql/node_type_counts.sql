SELECT node_type, count(*)::BIGINT AS node_rows, count(DISTINCT id)::BIGINT AS ids FROM graph_nodes GROUP BY node_type

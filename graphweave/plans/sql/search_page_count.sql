SELECT least(25, greatest(0, count(*) - 50))::BIGINT AS page_count
FROM graph_nodes WHERE lower(display_name) LIKE '%ora%'

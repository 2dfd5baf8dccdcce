WITH records AS ( SELECT node_id AS id, name AS display_name, 'entity' AS node_type, loaded_at FROM entity_rows
  UNION ALL SELECT node_id, name, 'officer', loaded_at FROM officer_rows
  UNION ALL SELECT node_id, name, 'intermediary', loaded_at FROM intermediary_rows
  UNION ALL SELECT node_id, address, 'address', loaded_at FROM address_rows),
known AS (SELECT node_type, id, replace(lower(trim(regexp_replace(display_name, '[ \t\r\n]+', ' ', 'g'))), 'ς', 'σ') AS name FROM graph_nodes),
counted AS (SELECT node_type, name, count(DISTINCT id) AS matches, min(id) AS match_id FROM known WHERE name <> '' GROUP BY ALL)
SELECT r.id, r.display_name, r.node_type, coalesce(c.matches, 0)::BIGINT AS matches, c.match_id
FROM records r LEFT JOIN counted c ON c.node_type = r.node_type
 AND c.name = replace(lower(trim(regexp_replace(r.display_name, '[ \t\r\n]+', ' ', 'g'))), 'ς', 'σ')

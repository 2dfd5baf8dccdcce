WITH records AS ( SELECT node_id AS id, name AS display_name, 'entity' AS node_type, loaded_at FROM entity_rows
  UNION ALL SELECT node_id, name, 'officer', loaded_at FROM officer_rows
  UNION ALL SELECT node_id, name, 'intermediary', loaded_at FROM intermediary_rows
  UNION ALL SELECT node_id, address, 'address', loaded_at FROM address_rows),
nodes AS (SELECT id, node_type, display_name FROM records WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, node_type, display_name NULLS FIRST) = 1),
edges AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM relationship_rows WHERE rel_type IS NOT NULL
          AND node_id_start IN (SELECT id FROM nodes) AND node_id_end IN (SELECT id FROM nodes)),
leaving AS (SELECT node_id_start AS id, count(*) AS n FROM edges GROUP BY ALL),
entering AS (SELECT node_id_end AS id, count(*) AS n FROM edges GROUP BY ALL)
SELECT id, node_type, display_name, coalesce(l.n, 0)::BIGINT AS edges_out, coalesce(e.n, 0)::BIGINT AS edges_in
FROM nodes LEFT JOIN leaving l USING (id) LEFT JOIN entering e USING (id)

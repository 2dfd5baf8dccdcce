WITH known AS (
  SELECT DISTINCT node_id AS id FROM (
    SELECT node_id FROM entity_rows UNION ALL SELECT node_id FROM officer_rows
    UNION ALL SELECT node_id FROM intermediary_rows UNION ALL SELECT node_id FROM address_rows)
  WHERE node_id IS NOT NULL
)
SELECT r.node_id_start, r.node_id_end, r.rel_type,
       r.node_id_start IN (SELECT id FROM known) AS start_known,
       r.node_id_end IN (SELECT id FROM known) AS end_known,
       r.node_id_start = r.node_id_end AS self_loop,
       r.rel_type IS NULL AS rel_type_missing
FROM relationship_rows r

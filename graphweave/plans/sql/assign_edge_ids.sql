SELECT (row_number() OVER (ORDER BY node_id_start NULLS FIRST, node_id_end NULLS FIRST, rel_type NULLS FIRST, link NULLS FIRST, status NULLS FIRST, creation_date NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, loaded_at NULLS FIRST))::BIGINT AS id, node_id_start, node_id_end, rel_type
FROM relationship_rows

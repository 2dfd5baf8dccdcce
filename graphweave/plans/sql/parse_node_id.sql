SELECT request_id, node_ref, CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try_cast(node_ref AS BIGINT) END AS node_id FROM lookup_requests

SELECT 'nodes' AS table_name,
       ((SELECT count(*) FROM entity_rows) + (SELECT count(*) FROM officer_rows)
        + (SELECT count(*) FROM intermediary_rows) + (SELECT count(*) FROM address_rows))::BIGINT AS row_count
UNION ALL SELECT 'edges', (SELECT count(*) FROM relationship_rows)::BIGINT

WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY node_type NULLS FIRST, display_name NULLS FIRST, jurisdiction NULLS FIRST, jurisdiction_description NULLS FIRST, country_codes NULLS FIRST, countries NULLS FIRST, incorporation_date NULLS FIRST, status NULLS FIRST, company_type NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, note NULLS FIRST, risk_score NULLS FIRST, first_seen NULLS FIRST, aliases NULLS FIRST, registry NULLS FIRST) AS rn
    FROM graph_nodes) WHERE rn = 1
),
links AS (SELECT DISTINCT source_id, target_id FROM graph_edges
          WHERE edge_type = 'intermediary_of'
            AND source_id IN (SELECT id FROM graph_nodes WHERE node_type = 'intermediary')
            AND target_id IN (SELECT id FROM graph_nodes WHERE node_type = 'entity'))
SELECT l.source_id AS intermediary_id, c.jurisdiction, count(*)::BIGINT AS entities
FROM links l JOIN chosen c ON c.id = l.target_id GROUP BY ALL

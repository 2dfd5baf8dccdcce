WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY node_type NULLS FIRST, display_name NULLS FIRST, jurisdiction NULLS FIRST, jurisdiction_description NULLS FIRST, country_codes NULLS FIRST, countries NULLS FIRST, incorporation_date NULLS FIRST, status NULLS FIRST, company_type NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, note NULLS FIRST, risk_score NULLS FIRST, first_seen NULLS FIRST, aliases NULLS FIRST, registry NULLS FIRST) AS rn
    FROM graph_nodes) WHERE rn = 1
),
deg AS (
  SELECT id, count(*) AS degree FROM (
    SELECT source_id AS id FROM graph_edges UNION ALL SELECT target_id FROM graph_edges) GROUP BY id
)
SELECT (row_number() OVER (ORDER BY d.degree DESC, d.id))::INTEGER AS rank, d.id, c.node_type, c.display_name, d.degree::BIGINT AS degree
FROM deg d JOIN chosen c ON c.id = d.id
ORDER BY d.degree DESC, d.id LIMIT 100

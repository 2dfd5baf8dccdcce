WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY node_type NULLS FIRST, display_name NULLS FIRST, jurisdiction NULLS FIRST, jurisdiction_description NULLS FIRST, country_codes NULLS FIRST, countries NULLS FIRST, incorporation_date NULLS FIRST, status NULLS FIRST, company_type NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, note NULLS FIRST, risk_score NULLS FIRST, first_seen NULLS FIRST, aliases NULLS FIRST, registry NULLS FIRST) AS rn
    FROM graph_nodes) WHERE rn = 1
)
SELECT id, display_name, node_type, jurisdiction, jurisdiction_description, country_codes, countries, incorporation_date, status, company_type, source_label, valid_until, note, risk_score, first_seen, aliases, registry FROM chosen

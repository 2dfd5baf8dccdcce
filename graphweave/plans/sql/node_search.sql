SELECT id, display_name, node_type, jurisdiction, jurisdiction_description, country_codes, countries, incorporation_date, status, company_type, source_label, valid_until, note, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS risk_score, first_seen, aliases, registry FROM graph_nodes WHERE lower(display_name) LIKE '%calder%' ORDER BY id NULLS FIRST, display_name NULLS FIRST, node_type NULLS FIRST, jurisdiction NULLS FIRST, jurisdiction_description NULLS FIRST, country_codes NULLS FIRST, countries NULLS FIRST, incorporation_date NULLS FIRST, status NULLS FIRST, company_type NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, note NULLS FIRST, risk_score NULLS FIRST, first_seen NULLS FIRST, aliases NULLS FIRST, registry NULLS FIRST LIMIT 25 OFFSET 0

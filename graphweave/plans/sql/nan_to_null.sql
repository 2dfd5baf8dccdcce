SELECT id, display_name, node_type, jurisdiction, jurisdiction_description, country_codes, countries, incorporation_date, status, company_type, source_label, valid_until, note, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS risk_score, first_seen, aliases, registry FROM graph_nodes

WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY node_type NULLS FIRST, display_name NULLS FIRST, jurisdiction NULLS FIRST, jurisdiction_description NULLS FIRST, country_codes NULLS FIRST, countries NULLS FIRST, incorporation_date NULLS FIRST, status NULLS FIRST, company_type NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, note NULLS FIRST, risk_score NULLS FIRST, first_seen NULLS FIRST, aliases NULLS FIRST, registry NULLS FIRST) AS rn
    FROM graph_nodes) WHERE rn = 1
)
SELECT r.request_id, r.node_ref, CASE WHEN regexp_full_match(r.node_ref, '[0-9]+') THEN try_cast(r.node_ref AS BIGINT) END AS node_id,
       CASE WHEN c.id IS NULL THEN 0 ELSE 1 END AS found, c.id, c.display_name, c.node_type, c.jurisdiction, c.jurisdiction_description, c.country_codes, c.countries, c.incorporation_date, c.status, c.company_type, c.source_label, c.valid_until, c.note, CASE WHEN isnan(c.risk_score) THEN NULL ELSE c.risk_score END AS risk_score, c.first_seen, c.aliases, c.registry
FROM lookup_requests r LEFT JOIN chosen c ON c.id = CASE WHEN regexp_full_match(r.node_ref, '[0-9]+') THEN try_cast(r.node_ref AS BIGINT) END

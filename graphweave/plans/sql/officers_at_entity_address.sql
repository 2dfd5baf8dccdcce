WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY node_type NULLS FIRST, display_name NULLS FIRST, jurisdiction NULLS FIRST, jurisdiction_description NULLS FIRST, country_codes NULLS FIRST, countries NULLS FIRST, incorporation_date NULLS FIRST, status NULLS FIRST, company_type NULLS FIRST, source_label NULLS FIRST, valid_until NULLS FIRST, note NULLS FIRST, risk_score NULLS FIRST, first_seen NULLS FIRST, aliases NULLS FIRST, registry NULLS FIRST) AS rn
    FROM graph_nodes) WHERE rn = 1
),
links AS (SELECT DISTINCT edge_type, s.node_type AS s, t.node_type AS t, source_id, target_id FROM graph_edges
          JOIN graph_nodes s ON s.id = source_id JOIN graph_nodes t ON t.id = target_id)
SELECT a.source_id AS officer_id, a.target_id AS entity_id, b.target_id AS address_id,
       o.display_name AS officer_name, e.display_name AS entity_name, d.display_name AS address
FROM links a
JOIN links b ON b.source_id = a.source_id AND b.edge_type = 'registered_address' AND b.s = 'officer' AND b.t = 'address'
JOIN links c ON c.source_id = a.target_id AND c.target_id = b.target_id AND c.edge_type = 'registered_address'
            AND c.s = 'entity' AND c.t = 'address'
JOIN chosen o ON o.id = a.source_id JOIN chosen e ON e.id = a.target_id JOIN chosen d ON d.id = b.target_id
WHERE a.edge_type = 'officer_of' AND a.s = 'officer' AND a.t = 'entity'

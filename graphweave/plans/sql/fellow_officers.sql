WITH dated AS (
  SELECT DISTINCT target_id AS entity_id, source_id AS officer_id,
    CASE WHEN regexp_full_match(upper(trim(start_date)), '[0-9]{2}-[A-Z]{3}-[0-9]{4}')
         THEN try_strptime(trim(start_date), '%d-%b-%Y') END AS first,
    coalesce(CASE WHEN regexp_full_match(upper(trim(end_date)), '[0-9]{2}-[A-Z]{3}-[0-9]{4}')
                  THEN try_strptime(trim(end_date), '%d-%b-%Y') END, TIMESTAMP '9999-12-31') AS last
  FROM graph_edges
  WHERE edge_type = 'officer_of' AND source_id IN (SELECT id FROM graph_nodes WHERE node_type = 'officer')
    AND target_id IN (SELECT id FROM graph_nodes WHERE node_type = 'entity')),
terms AS (SELECT * FROM dated WHERE first <= last)
SELECT a.entity_id, a.officer_id, count(DISTINCT b.officer_id) AS fellow_officers
FROM terms a LEFT JOIN terms b
  ON a.entity_id = b.entity_id AND a.officer_id <> b.officer_id AND a.first <= b.last AND b.first <= a.last
GROUP BY ALL

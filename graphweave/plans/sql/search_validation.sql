WITH r AS (
  SELECT request_id, target_table, coalesce(page_limit, 25) AS lim, coalesce(page_offset, 0) AS off FROM search_requests
),
cols AS (
  SELECT 'nodes' AS t, unnest(['id','display_name','node_type','jurisdiction','jurisdiction_description','country_codes','countries','incorporation_date','status','company_type','source_label','valid_until','note','risk_score','first_seen','aliases','registry']) AS c
  UNION ALL SELECT 'edges', unnest(['id','source_id','target_id','edge_type','link','status','start_date','end_date','source_label','valid_until'])
),
bad AS (
  SELECT c.request_id, arg_min(c.column_name, c.criterion_no) AS col
  FROM search_criteria c JOIN r ON r.request_id = c.request_id
  WHERE NOT EXISTS (SELECT 1 FROM cols WHERE cols.t = r.target_table AND cols.c = c.column_name)
  GROUP BY c.request_id
)
SELECT r.request_id,
  CASE WHEN r.lim < 0 OR r.lim > 100 THEN 'invalid_limit'
       WHEN r.off < 0 THEN 'invalid_offset'
       WHEN r.target_table NOT IN ('nodes', 'edges') THEN 'invalid_table'
       WHEN NOT EXISTS (SELECT 1 FROM search_criteria c WHERE c.request_id = r.request_id) THEN 'no_criteria'
       WHEN bad.col IS NOT NULL THEN 'invalid_column' ELSE 'ok' END AS outcome,
  CASE WHEN r.lim BETWEEN 0 AND 100 AND r.off >= 0 AND r.target_table IN ('nodes', 'edges') THEN bad.col END AS detail
FROM r LEFT JOIN bad ON bad.request_id = r.request_id

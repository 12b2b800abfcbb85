SELECT table_name, count(decision) AS n_offered, count(*) FILTER (decision = 'loaded') AS n_loaded,
       count(*) FILTER (decision = 'bad_value') AS n_bad_value, count(*) FILTER (decision = 'orphan') AS n_orphan
FROM warehouse_tables
LEFT JOIN decided_rows USING (table_name)
GROUP BY table_name

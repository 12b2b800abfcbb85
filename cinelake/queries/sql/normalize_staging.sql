SELECT table_name, count(o.n_nulls) AS n_rows, count(DISTINCT key) AS n_keys,
       coalesce(sum(o.n_nulls), 0)::BIGINT AS n_nulls, count(o.n_nulls) = 0 AS is_empty
FROM warehouse_tables
LEFT JOIN offered_rows o USING (table_name)
GROUP BY table_name

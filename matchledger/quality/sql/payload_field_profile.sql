SELECT
    table_name,
    path,
    CASE
        WHEN path = '$' THEN 'invalid'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(content), 'NULL'))
    END AS json_type,
    count(*) AS n_rows,
    count(*) / max(table_size) AS share,
    min(_loaded_at) AS first_loaded_at
FROM payload_fields
GROUP BY ALL

SELECT collection_name, load_date, count(*) FILTER (NOT is_blank AND NOT is_malformed) AS documents,
       count(*) FILTER (is_malformed) AS quarantined
FROM export_lines GROUP BY ALL

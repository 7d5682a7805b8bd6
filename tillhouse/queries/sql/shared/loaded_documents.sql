SELECT collection_name, load_date, raw_data
FROM export_lines JOIN attempted_loads USING (collection_name, load_date)
WHERE loads AND NOT is_blank

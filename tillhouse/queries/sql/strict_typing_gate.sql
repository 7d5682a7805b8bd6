SELECT table_name, column_name, reason, count(*) AS documents FROM unfit_values GROUP BY ALL

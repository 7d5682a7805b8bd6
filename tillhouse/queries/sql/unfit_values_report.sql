SELECT * FROM unfit_values

SELECT * FROM export_files WHERE documents + quarantined > 0

SELECT * FROM mode_rows

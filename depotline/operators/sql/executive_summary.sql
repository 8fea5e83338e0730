SELECT * FROM summary_row

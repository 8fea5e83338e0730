SELECT * FROM ribbon_row

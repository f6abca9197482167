-- All themes.
SELECT col_id, col_name, col_filename FROM colors

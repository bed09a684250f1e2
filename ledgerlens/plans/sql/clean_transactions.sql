SELECT * EXCLUDE (row_key) FROM cleaned_export

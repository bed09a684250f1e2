SELECT row_number() OVER (ORDER BY md5('42|shuffle|' || row_key)) AS row_position, * EXCLUDE (row_key)
FROM cleaned_export

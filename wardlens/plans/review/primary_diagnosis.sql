SELECT d.*, titles.row_id AS dictionary_row_id, short_title, long_title
FROM diagnoses_icd d JOIN d_icd_diagnoses titles USING (icd9_code)
WHERE seq_num = 1

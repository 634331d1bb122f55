SELECT note_id, regexp_extract_all(coalesce(chartext, ''), '[\p{L}\p{N}_]+') AS tokens
FROM adult_notes

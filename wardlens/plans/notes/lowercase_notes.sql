SELECT note_id, lower(coalesce(chartext, '')) AS text
FROM adult_notes

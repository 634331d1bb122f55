"""ICU mortality prediction from stay features, clinical notes, and an ensemble of both."""

"""Topic modelling of clinical notes, with coherence-based model selection and keyword search."""

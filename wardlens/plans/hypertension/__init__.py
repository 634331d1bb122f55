"""The hypertension study: regressions on vital-sign summaries, and recurrent networks on full time series."""

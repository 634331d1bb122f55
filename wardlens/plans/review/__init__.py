"""Review of the clinical record tables: patient reports, cohort summaries and a referential integrity audit."""

"""Models fitted on full tables: regression, classification, clustering, fixed effects and text similarity."""

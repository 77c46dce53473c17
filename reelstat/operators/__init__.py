"""DataFrame operators: cleaning, enrichment, splits, profiles, distributions,
effect models, factorisation and evaluation."""

"""Star schema views, the metrics layer, analyses, reports, audits and models."""

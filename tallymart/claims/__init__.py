"""Statistics, reports and audits for medical claims."""

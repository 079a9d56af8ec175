"""Data quality audits of the source files: missing, ambiguous or implausible values, and issues masked by cleaning."""

"""Column defaults, constraint validation and rejection reasons for rows written to the stored tables."""

"""Column expressions for row-level transformations of job postings."""

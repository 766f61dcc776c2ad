"""Audits of data quality issues, including rows that other jobs silently drop and conflicts they resolve."""

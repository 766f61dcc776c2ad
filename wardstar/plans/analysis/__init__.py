"""Descriptive statistics and dashboard metrics built on the warehouse."""

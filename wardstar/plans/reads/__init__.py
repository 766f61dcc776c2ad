"""Warehouse queries for list, profile and peer requests, served individually or in batches of any size.

Jobs that serve `read_requests` load them from `data_dir`. Hospital data comes from the warehouse
in `warehouse_dir` if provided, and otherwise from the tables in `data_dir`.
"""

"""Readers and writers for data exchanged between the warehouse and external systems."""

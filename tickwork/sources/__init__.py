"""Readers that turn stored and landed vendor data into typed tables."""

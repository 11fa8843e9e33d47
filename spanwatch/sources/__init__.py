"""Readers for the fleet's tables and feeds."""

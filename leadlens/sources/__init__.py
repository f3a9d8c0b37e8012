"""Readers for source tables and raw payloads, and writers for tables and exports."""

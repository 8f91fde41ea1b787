"""Landed tables, vendor frames, CSV files, committed writes and the bucketed bar store."""

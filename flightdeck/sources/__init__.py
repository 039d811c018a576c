"""Readers for the input tables, delimited report files and the raw flight feed."""

from flightdeck.sources.tables import FlightTables, read_table

__all__ = ["FlightTables", "read_table"]

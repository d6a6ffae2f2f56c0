"""Readers of the input tables: schema folder, archived responses, landed notices."""

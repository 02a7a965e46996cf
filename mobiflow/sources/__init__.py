"""Readers for landed feeds and raw tables, and sinks for marts."""

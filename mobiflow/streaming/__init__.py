"""Structured Streaming jobs: landing the status topic, streaming loads and rollups.

Sources are streaming DataFrames, so the same job runs on the status topic
(Kafka) or on a folder of landed files; tests use files.
"""

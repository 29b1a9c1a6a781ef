"""Data sources and sinks: product tables, text models, run outputs and scratch storage."""

"""Reusable DataFrame -> DataFrame operators: profiling, data-quality checks, documents, warehouse loads."""

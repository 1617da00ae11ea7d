"""End-to-end jobs that read an input path and write predictions, metrics and reports.

Each module's ``run`` function is the entry point called by the CLI.
"""

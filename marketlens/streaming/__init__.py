"""Structured Streaming jobs that read an inbox with one folder of Parquet files per source table.

Each job processes the files that have arrived since its last run and then stops. Checkpoints are
stored alongside the output, so a job can be interrupted at any point and restarted. Source data
can arrive weeks late, and no job drops late rows.
"""

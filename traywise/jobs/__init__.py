"""End-to-end jobs that validate input, run operators, and write results and reports.

Each job writes to its own subfolders of the output folder. Rerunning a job overwrites only those
subfolders.
"""

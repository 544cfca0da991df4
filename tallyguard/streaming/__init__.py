"""Continuous jobs over delivered files: typed ingestion and live reports.

Both jobs read the delivery inbox with Spark's file stream source, so files
are taken oldest first (by arrival), late files whenever they appear, and a
restart resumes from the checkpoint without losing or repeating a file.
"""

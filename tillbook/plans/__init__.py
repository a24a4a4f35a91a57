"""Data marts and reports.

Each module contains DataFrame transformations that implement the business rules, and jobs that
take ``(spark, data_dir)`` and apply those transformations to a directory of input tables.
"""

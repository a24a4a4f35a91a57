"""Jobs that load source tables and delivered files into the warehouse.

All jobs are idempotent: they can be interrupted at any point and rerun without losing or duplicating rows.
"""

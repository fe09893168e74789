"""Data quality reports on records that the loads reject, drop or silently correct."""

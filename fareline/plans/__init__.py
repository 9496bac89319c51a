"""Jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one parquet file per table (``bookings.parquet``, ...).  Jobs
that must leave tables behind (stores, cleaned extracts, exports) write below
the session's checkpoint folder and return what they wrote, read back.
"""

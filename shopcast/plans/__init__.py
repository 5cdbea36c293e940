"""Named jobs: each reads a folder of tables and returns one result DataFrame.

Every job has the signature ``job(spark, base)`` where ``base`` is the folder
that holds the tables (``order_lines.parquet`` and so on).
"""

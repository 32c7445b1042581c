"""Query plans over a folder of stored tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per table, and returns a lazy DataFrame.
"""

"""Ready-made queries over a folder of input tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<name>.parquet`` per input table (``shop_customers``, ``shop_orders``,
``order_items``, ``order_event_log``, ``products``), and returns a
DataFrame.  Queries that write (lake, warehouse, topics, streams) put their
output in a fresh folder below the session's shared checkpoint folder.
"""

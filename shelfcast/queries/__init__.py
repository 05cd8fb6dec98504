"""Built-in queries. Each takes a session and a directory of standard tables (see ``TableReader``).

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job in
``shelfcast.plans`` or ``shelfcast.streaming`` directly to set the output path. Each module has a
``_sql`` counterpart with equivalent DuckDB SQL for the tests, under the same names in uppercase.
"""

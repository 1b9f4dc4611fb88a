"""ledgerflow: snapshot comparison, capacity-limited reservations and sales reporting on Spark.

Every operator takes and returns DataFrames and is built from public Spark APIs, so that
Catalyst can prune columns, push filters into the Parquet scans and pick join strategies.

Subpackages:

* ``sources``   - declared table schemas and readers.
* ``functions`` - Column-level helpers (rendering, key checks, month windows, counters).
* ``operators`` - the DataFrame operators (compare, history, reservations, reports, upkeep).
* ``plans``     - whole jobs bound to a folder of tables: read, compute, store.
* ``streaming`` - Structured Streaming versions of the reservation, sales and pack jobs.
"""

__version__ = "0.1.0"

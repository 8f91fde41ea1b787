"""barwise: daily price bars to model-ready tables on Spark.

Modules:

* ``functions`` - shared column expressions (division, rolling frames, parsing).
* ``sources`` - reading landed tables, vendor frames and CSV files; committed writes.
* ``operators`` - DataFrame to DataFrame steps: cleaning, labels, features, checks.
* ``plans`` - table-level jobs that take a session and a tables folder.
* ``streaming`` - the same rules kept up to date as deliveries stream in.
"""

__version__ = "0.1.0"

"""marketpanel: daily equity price analytics on Spark.

The library turns a vendor folder of per-company price files into a clean
daily bar table, audits its quality, and finds companies whose returns move
together (pairwise correlation and hierarchical clustering). Every operator
is a function from DataFrame to DataFrame, so stages chain with
``DataFrame.transform`` and Catalyst plans the whole chain at once.

Sub-packages:

* ``sources``   - reading the vendor folder, the metadata file and stored tables
* ``functions`` - column expressions (lenient parsing, exact rounding, ...)
* ``operators`` - cleaning, quality audits, returns, correlation, clustering
* ``plans``     - end-to-end jobs and the named queries built from the operators
* ``streaming`` - incremental ingest of price files as they land
"""

__version__ = "0.1.0"

"""tessera: sparse matrices, graphs and keyed records as Spark DataFrame operators.

The library multiplies sparse coordinate matrices, labels graph groups by
minimum-label propagation and counts their sizes, joins employee and
department records, averages readings per key, and reads and writes the
comma-separated text layouts those jobs exchange.  Every operator is a plain
function from DataFrames to a DataFrame built from Spark's own column
expressions, so Catalyst plans it and the work runs on the executors.

Sub-packages:

* ``tessera.functions``  -- column expressions: line rules, number text.
* ``tessera.sources``    -- raw text lines, typed readers, writers, staging.
* ``tessera.operators``  -- matrix, graph, relational and measurement operators.
* ``tessera.plans``      -- whole jobs: file-to-file programs and table queries.
* ``tessera.streaming``  -- Structured Streaming versions of the loaders and aggregates.
"""

__version__ = "0.1.0"

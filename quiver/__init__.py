"""quiver: batch and streaming analytics on large directed graphs with PySpark.

A quiver is a directed multigraph: repeated edges and self-loops are allowed,
which is exactly how follow and link exports arrive.  Every operator here is a
function from DataFrames to DataFrames built on Spark's own expressions, joins,
aggregations, windows and Structured Streaming, so Catalyst plans the work and
it scales with the cluster.

Subpackages
-----------
sources    readers for the edge, link, rank and text tables and the text sinks
functions  column expressions: strict id parsing, last/even token extraction
operators  graph operators: degrees, paths, triangles, PageRank, sketches
plans      end-to-end jobs that bind a folder of tables to the operators
streaming  incremental versions of the counting and validation jobs
"""

__version__ = "0.1.0"

"""martkit: retail and customer analytics jobs on Spark DataFrames.

Sub-packages:
  sources    - reading tables (Parquet, CSV with declared schemas, JDBC, object stores) and
               writing reports and published tables without deleting earlier runs
  functions  - column expressions: contact cleaning, banding, exact half-up rounding
  operators  - reusable DataFrame operators: top-k, positions, deduplication, repeated rows,
               quality checks, schema conforming, connected components
  plans      - the jobs themselves, one module per business area, each with its expected-result SQL
  streaming  - incremental versions of the jobs over arriving files
"""

__version__ = "0.1.0"

"""reconcilia: Spark-native reconciliation of HR and payroll exports.

Two systems hold the same employees: the source (system of record) and the
target (the system being checked). Every audit reads both exports and a
mapping, conforms and cleanses the columns, aligns records by employee, gives
every compared value a status and summarizes the statuses.

Packages:

* ``sources``   - reading exports (parquet tables, delimited text, workbooks,
  code dictionaries) and writing reports.
* ``functions`` - column expressions that cleanse and normalize raw cells.
* ``operators`` - DataFrame operators: crosswalks, survivorship, pivots,
  alignment, allocation rules, comparison rules and summaries.
* ``plans``     - the audits and reports built from those operators, each a
  function ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` - incremental versions of the deduction audit and the
  withholding pivot on Structured Streaming.
"""

__version__ = "0.1.0"

"""ledgerspark: bank and wallet alert messages turned into a transaction ledger, analysed per user on Spark.

Every job is a function from DataFrames to DataFrames, keyed by ``user_id``; a result that a
single-user application would return as a scalar becomes one row per user.

Subpackages:

* ``functions`` - column expressions (text rules, amounts, dates, categories, rounding).
* ``sources``   - table loading, phone-backup XML, CSV exports, pushed payloads.
* ``operators`` - message parsing, ledger reports, series, anomalies, budgets, table maintenance.
* ``plans``     - runnable jobs that read a folder of tables and return a DataFrame.
* ``streaming`` - Structured Streaming ingestion of pushed messages.
"""

__version__ = "0.1.0"

"""ledgerlens: retail-banking analytics as Spark DataFrame jobs.

The package turns a bank's stored tables (customers, ledger, statement files,
segments, products and assistant chats) into reports, segments, balance
forecasts, product recommendations and assistant context, for every customer
at once.

Layout:

- ``sources``: reading the stored tables and parsing statement lines.
- ``functions``: column expressions and fixed business constants.
- ``operators``: DataFrame -> DataFrame building blocks, one module per domain.
- ``plans``: end-to-end jobs taking ``(spark, tables_dir)``; the ones that
  write model tables or snapshots do so under the session's shared folder.
- ``streaming``: Structured Streaming versions of ingest, ledger and chat jobs.
"""

__version__ = "0.1.0"

"""ledgerlens: audit subcontractor invoices at scale on Apache Spark.

Invoices arrive as JSON messages on a broker topic. ledgerlens decodes them,
scores each one with two billing rules (padded hours, off-contract rate),
lands the scored rows in a Parquet lake and derives KPIs, duplicate-billing
findings, data-quality reports and dashboard panels from it. Work orders and
the contract table feed reconciliation checks and the billing operators that
price work orders and plant labelled faults for testing detectors.

Everything is a DataFrame transformation; batch and streaming share the same
decode and scoring functions.
"""

__version__ = "0.1.0"

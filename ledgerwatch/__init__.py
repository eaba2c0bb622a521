"""ledgerwatch: payment-fraud graph building, risk rules and reports on Spark.

The package turns hourly event tables and JSON event topics into a typed
property graph of accounts, cards, emails, phones and IP addresses, checks
every transfer against seven risk rules, and reports on the blocklist.
Every operator is a DataFrame-to-DataFrame function built from Spark column
expressions, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["session", "schemas"]

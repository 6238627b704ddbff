"""viewledger: Spark jobs for a video subscription service.

The package turns raw playback, play-press and payment feeds into resume
pointers, an append-only viewing ledger and overdraft-safe balances, validates
whole tables against key, reference and business rules, applies back-office
change requests, and produces the continue-watching, studio consumption,
regional traffic and pseudonymous engagement reports.

Layout:

- ``sources``: typed scans of the raw tables and writers for snapshots,
  quarantines and read-optimised layouts.
- ``functions``: column expressions (exact decimals, collation-aware text,
  ages, item keys).
- ``operators``: DataFrame-to-DataFrame building blocks (validation, playback,
  payments, change processing, governance).
- ``plans``: one job per published dataset, taking ``(spark, base_dir)``.
- ``streaming``: Structured Streaming twins of the incremental jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

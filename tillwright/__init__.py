"""tillwright: a Spark job library that turns a messy point-of-sale feed into an audited retail warehouse.

Subpackages:

- ``functions``: column expressions (word-casing, strict casts, exact decimal
  rounding) and the business rules object.
- ``sources``: readers for the feed, store lookup and CSV drops; table writers.
- ``operators``: DataFrame-to-DataFrame steps (dedup, resolution, repair,
  modelling, reports, audits, analyses).
- ``plans``: whole jobs built from the operators (clean, star schema, refresh,
  merge) and their runnable entry points.
- ``streaming``: Structured Streaming versions of the cleaning and reporting jobs.
"""

__version__ = "0.1.0"

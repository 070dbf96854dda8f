"""Content lookups for personalised e-mail campaigns, built as Spark jobs.

A *run* serves one locale and launch date. Its variable definitions specify a content table, its
lookup key columns and the content columns that a template needs. Mailweave parses and validates
these definitions, builds and publishes the lookups, and keeps an audit trail. See the README for
an overview of the packages.
"""

__version__ = "0.1.0"

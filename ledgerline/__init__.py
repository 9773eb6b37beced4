"""ledgerline: retail, ratings, broker and booking data jobs as Spark DataFrame plans.

Every job is a composition of pure ``DataFrame -> DataFrame`` functions, so the same
logic serves batch tables and Structured Streaming micro-batches.  Readers and
writers live in :mod:`ledgerline.sources`, reusable column expressions in
:mod:`ledgerline.functions`, generic relational operators in
:mod:`ledgerline.operators`, domain pipelines in :mod:`ledgerline.plans` and
streaming jobs in :mod:`ledgerline.streaming`.
"""

__version__ = "0.1.0"

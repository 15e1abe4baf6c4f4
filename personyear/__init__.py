"""Person-year outcome indicators on Spark.

Turns administrative extracts (dated events and start/end spells) into one
flagged row per person and July-June financial year, plus the audits and
analyses built on those indicators.  Every transformation is a DataFrame
function made of built-in Spark expressions, so Catalyst can prune, push
down and plan it for cluster-scale inputs.

Layout:

* ``functions``  - Column helpers (financial years, text dates, text rules).
* ``sources``    - table and CSV readers, indicator and table writers.
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning,
  versions, spell expansion, indicator widening, interval coverage).
* ``plans``      - the jobs: indicator products and analyses, each a
  function of ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

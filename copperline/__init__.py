"""copperline: Spark jobs that track the retirement of copper telephone
exchanges from the regulator's published closure registers.

Subpackages:

* ``functions`` - column builders (code and date parsing, status, formats);
* ``sources`` - table readers, CSV import/export, link discovery in pages;
* ``operators`` - DataFrame-to-DataFrame steps (ingest, enrichment,
  summaries, search, history, data quality);
* ``plans`` - composite reports and the end-to-end refresh;
* ``streaming`` - Structured Streaming versions of ingest and search;
* ``jobs`` - one function per job over the archive's Parquet tables.
"""

__version__ = "0.1.0"

"""slicekeeper: policy-driven archiving, purging, restoring and expiry of table data on Spark.

A table of retention policies says which tables (or which rows of them) age out, after how
long, and how long their archives are kept.  The package turns that into Spark jobs:

* ``operators`` - DataFrame-to-DataFrame building blocks (selection, archive, manifest,
  purge, restore, expiry, reports, calendar windows, throttling, validation).
* ``sources`` - loading the metadata and payload tables, parsing archive files.
* ``functions`` - column expressions shared by the operators (cutoffs, name dates,
  calendar windows, path parsing).
* ``plans`` - the end-to-end jobs: archive, dry run, resume, delete-only, restore, expire,
  import of old-format archives.
* ``streaming`` - Structured Streaming variants of tagging, throttling and archiving.
* ``queries`` - one ready-made report or job per name, taking ``(spark, tables_folder)``.
"""

__version__ = "0.1.0"

"""Ready-made reports and jobs, one function per name, each taking ``(spark, tables_folder)``.

The folder holds the metadata and payload tables as ``<name>.parquet``.  Parameters that a
report needs (the as-of date, run id, calendar rule, ...) take the documented defaults of
:mod:`slicekeeper.queries.defaults`; call the operators directly for other values.  Jobs with
side effects write under a fresh folder of the session's shared checkpoint folder and return
what they wrote, read back.
"""

"""The programme's queries.

Each module holds pure ``DataFrame -> DataFrame`` functions plus one ``*_job``
function per query that takes ``(spark, base_dir)``, reads the tables under
``base_dir`` and returns the result DataFrame.
"""

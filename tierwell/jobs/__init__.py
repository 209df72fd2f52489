"""Built-in jobs, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the extracts described in ``tierwell.jobs.inputs``. A job that needs
persisted tables builds its own lake in the shared directory, which keeps jobs isolated. Jobs that
can be expressed in plain SQL have a reference query in ``sql/<job name>.sql``.
"""

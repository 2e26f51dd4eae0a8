"""Reports and jobs composed from the operators.

Each report has two forms: a function over DataFrames (for use inside other
jobs and in streaming ``foreachBatch`` handlers) and a ``*_report`` /
``*_job`` function that takes a session and a dataset folder and reads the
tables itself.
"""

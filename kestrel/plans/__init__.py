"""Jobs: read the input tables from a folder, run the operators, save results.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
publish results also write them under a fresh folder (see
``kestrel.session.work_dir``) and return the written copy.
"""

"""End-to-end jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``posts``, ``post_lines``, ``watch_terms`` as Parquet) and returns the job's result
as a DataFrame. Jobs that write files put them under the session's checkpoint
folder (see ``termstats.session.work_dir``) and return what they read back.
"""

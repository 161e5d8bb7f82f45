"""Ready-made jobs: each takes ``(spark, data_dir)``, reads the tables it needs from that folder and returns a DataFrame.

Reference SQL constants (``*_SQL``) state the same results in plain SQL over
the tables registered as views under their names; the tests compare the jobs
with them.
"""

"""Jobs: each reads the service's tables from a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and builds one
lazy plan from the raw tables; optional keyword parameters carry the job's
settings.
"""

"""Named jobs: functions of ``(spark, root)`` that read the tables under
``root`` and return the job's result as a DataFrame."""

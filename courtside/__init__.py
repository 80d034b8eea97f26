"""courtside: rank players within seasons and forecast the award podium, on Spark.

The library is a set of ``DataFrame -> DataFrame`` building blocks (``operators``,
``functions``), readers and writers (``sources``), batch jobs that compose them
(``plans``) and incremental versions of the feed jobs (``streaming``).  Every
job that a user runs from the command line or a scheduler takes a Spark session
and the folder that holds the input tables; see ``courtside.plans``.
"""

__all__ = ["session"]

"""Complete jobs over the project's tables.

Each public job takes ``(spark, base)`` where ``base`` is the folder holding
the tables, plus keyword parameters with the defaults the job is known by.
"""

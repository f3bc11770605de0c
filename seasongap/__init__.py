"""Find missing episodes in a media library using Spark.

``operators`` contains DataFrame transformations and ``sources`` handles reads and writes.
``plans``, ``streaming`` and ``models`` combine the two into schedulable jobs.
"""

"""Movie catalogue analytics on Spark.

Landed responses of a movie web service (listings, movie details, credit
lists, award pages, person details) are loaded into eight typed,
de-duplicated catalogue tables with enforced keys, then queried by
reports, keyword search, data-quality checks, graph and streaming jobs.
"""

"""answerscope: Spark-native analytics over a question-and-answer community's public dump.

The library answers two questions about a technology tag -- who answers questions on it, where
they are and how reputable they are, and how many questions carried it in each year -- and a
family of related reports, all as DataFrame jobs that Catalyst plans and Spark runs at scale.

Layout:
    sources    readers and writers: Parquet tables, XML dump lines, listing pages, JDBC, URL lists
    functions  Column-level helpers: tag parsing, location rules, marker sizes, distances
    operators  DataFrame -> DataFrame steps: posts, users, geocoding, sketches, graphs, models
    plans      query-level jobs of (spark, root, ...) that read the tables and compose operators
    streaming  Structured Streaming versions of the jobs that keep serving tables current
"""

__version__ = "0.1.0"

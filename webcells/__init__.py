"""webcells: web-crawl indexing and versioned cell tables on Spark DataFrames.

``sources`` reads and writes the stored tables, ``functions`` holds column
expressions for bytes and keys, ``operators`` the DataFrame operators,
``plans`` one job per named query, and ``streaming`` the change feed.
"""

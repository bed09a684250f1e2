"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that count keys, assign row numbers or iterate trigger Spark jobs when called.
"""

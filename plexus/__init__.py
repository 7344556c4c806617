"""plexus: Spark-native analytics for friend graphs, number files, sparse
matrices and a live post feed scored for sentiment.

Every job is a plain DataFrame function: sources parse raw lines into typed
tables, operators compose with ``DataFrame.transform``, plans wire them into
the named queries and command-line jobs, and the streaming package runs the
feed jobs as checkpointed Structured Streaming queries.
"""

__version__ = "0.1.0"

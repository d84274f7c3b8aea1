"""pushlake: source-control push archives to a clean commit table and reports, on Spark.

Layers:

- ``pushlake.sources``: decoding and scanning archives, reading and writing tables.
- ``pushlake.functions``: column expressions (parsing, trimming, automation rules).
- ``pushlake.operators``: DataFrame-to-DataFrame steps: cleaning, reports, audits.
- ``pushlake.plans``: jobs and queries bound to folders of tables.
- ``pushlake.streaming``: the same jobs over archive files arriving as a stream.
"""

__version__ = "0.1.0"

"""tessera: Spark jobs that turn messy record snapshots into checked, analysis-ready tables.

The package is organised by role:

* ``tessera.functions`` -- ``Column`` builders (text cleaning, parsers, party strings,
  region keys, canonical hashing). They never collect and run inside whole-stage codegen.
* ``tessera.sources`` -- scans and decoders of stored inputs (contract snapshots, landed
  payloads and manifests, API pages, statistics cubes).
* ``tessera.operators`` -- table-in, table-out jobs: staging, curation, loading, layers,
  population, analytics and the delay model.
* ``tessera.streaming`` -- the incremental page upsert on Structured Streaming.
* ``tessera.plans`` -- named queries that take ``(spark, tables_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"

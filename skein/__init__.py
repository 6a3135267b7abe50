"""skein: batch, streaming and knowledge-graph data jobs expressed as PySpark DataFrame plans.

The package is organised by role:

- ``functions``  column expressions (tokenisers, JSON codecs, time formats, RDF terms)
- ``sources``    readers that turn raw inputs (CSV lines, topic envelopes, N-Triples,
                 TSV facts, dropped files, ontology documents) into typed DataFrames
- ``sinks``      writers (JSON lines, N-Triples, search documents, bucketed tables, rejects)
- ``operators``  DataFrame-to-DataFrame building blocks (joins, nesting, windows,
                 fixpoints, PageRank, inference, clustering, rule mining)
- ``streaming``  Structured Streaming jobs built from the same operators
- ``plans``      end-to-end jobs taking ``(spark, folder)`` and returning a DataFrame
"""

__version__ = "0.1.0"

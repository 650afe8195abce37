"""docrecon: turn submitted claim documents into reconciled, auditable Spark tables.

The package is a set of DataFrame -> DataFrame operators shared by batch jobs and
Structured Streaming queries:

* ``functions``  scalar Column expressions (field grammars, keys, money, names)
* ``sources``    document, policy CSV, layer and review-zone readers and writers
* ``operators``  ingest, silver parsing, duplicate detection, policy maintenance,
                 reconciliation, auditor decisions, reports and file routing
* ``plans``      batch jobs that chain the operators and write the layer tables
* ``streaming``  the bronze -> silver -> gold streaming queries
"""

__version__ = "0.1.0"

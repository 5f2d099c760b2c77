"""sparkloom: analytics jobs over text, graphs, social posts, network logs,
grouped reports, price series, byte files and child-safety monitoring,
expressed as Spark DataFrame plans.

Layout
------
- ``sources``   typed readers and writers (tables, text, CSV, JSON, binary)
- ``functions`` column expressions shared by the jobs (tokenizers, parsers)
- ``operators`` DataFrame -> DataFrame operators, one module per domain
- ``plans``     whole jobs: read the tables, compose operators, return a DataFrame
- ``streaming`` Structured Streaming forms of the jobs, checkpointed and restartable
"""

__version__ = "0.1.0"

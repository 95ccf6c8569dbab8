"""Spark jobs over the CDN access logs of a package registry.

The layers build on each other in this order:

* ``functions``: column expressions (user agents, platforms, addresses, times, object keys)
* ``operators``: DataFrame transformations
* ``sources`` and ``sinks``: readers and writers for log files, tables, documents and job state
* ``jobs``, ``streaming`` and ``models``: end-to-end pipelines that write outputs
* ``plans``: named reports, each a function of a Spark session and a table directory
"""

__version__ = "0.1.0"

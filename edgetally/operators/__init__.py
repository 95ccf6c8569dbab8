"""DataFrame-to-DataFrame transformations.

Operators take no paths. Those that reuse an intermediate result materialize it in the ``workspace``.
"""

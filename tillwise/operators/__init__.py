"""DataFrame-to-DataFrame transformations.

A single customer, article, day or label may account for a third of all rows. ``joins``, ``ordering`` and ``pairing``
provide skew-resistant primitives, which the other modules use wherever group size is unbounded.
"""

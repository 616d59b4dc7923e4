"""Results that are updated incrementally as purchases arrive.

Late data is always accepted, so a watermark could never evict state. State is therefore kept in persisted tables
instead of executor memory, and each micro-batch is pre-aggregated before it is merged into that state.
"""

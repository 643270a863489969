"""Incremental jobs. Each run processes the data that has arrived since the last run, updates its tables, and exits.

Videos can be discovered years after publication and daily metrics can be restated much later, so no job sets a
watermark or drops late data. State therefore never expires, and is mostly kept in stored tables, where it can be
pruned and queried, rather than in the state store.
"""

"""Preparing text corpora for training language models.

One module per step: mixing sources, removing benchmark leaks, counting
tokens, identifying languages, sharding, archiving pages, finding near
duplicates, quality rules, replacing personal data, and finding licences.
"""

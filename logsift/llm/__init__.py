"""Operators that prepare text for training language models.

Each module holds one operator: near-duplicate search, classifiers, scans for
personal data and secrets, tokenisation, web archives, fingerprints and the
mixing of sources.  The rest of the library doesn't depend on this subpackage.
"""

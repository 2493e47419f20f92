"""Operators for preparing text corpora as language-model training data.

Extraction, near-duplicate detection, language and toxicity scoring, quality
rules, language-model scores, tokenised output, packing, sharding and
benchmark decontamination. Nothing else in the library imports this package.
"""

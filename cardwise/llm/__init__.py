"""Preparing text for language-model training.

Each module holds one operator over ordinary DataFrames: chat formatting,
main-text extraction, language identification, language-model scoring,
benchmark decontamination, quality and toxicity scoring, subword encoding,
near-duplicate groups, document fingerprints, removal of shared lines, the trie
of conversation beginnings and the alignment of two tokenizers. ``queries`` applies them to
the tables of a data folder.
"""

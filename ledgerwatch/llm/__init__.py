"""Preparing text corpora for language-model training: language, toxicity and
URL filters, near-duplicate and passage removal, benchmark decontamination,
chat formatting, tokenizing, sharding and vector search."""

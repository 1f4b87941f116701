"""Preparing text for language-model training: quality and toxicity scoring, near-duplicate
removal, personal data, tokens, packing, chat formatting, URL rules and vector search."""

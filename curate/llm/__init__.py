"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and read no other columns
unless documented. Null text is treated as empty. Nothing else in the library depends on this package.

=====================  ==========================================================
``quality``            importance resampling towards a target set of documents
``minhash``            near-duplicate document detection with b-bit MinHash
``recompression``      duplicate word sequence detection with recompression
``suffix_dedup``       duplicate byte sequence detection with merged Burrows-Wheeler transforms
``spotsigs``           document fingerprinting and similarity
``embedding_dedup``    near-duplicate embedding detection with rotated binary codes
``pii``                format-preserving pseudonymization of PII and secrets
``mixing``             source mixing by target weight, with an epoch cap
``token_counts``       token counting, cached by content digest
``packing``            fixed-length sequence packing with bin completion
=====================  ==========================================================
"""

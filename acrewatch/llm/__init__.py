"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column:

- ``language_id``: language identification using hyperdimensional character profiles.
- ``quality``: document-level quality rules and host-level classification.
- ``licences``: sentence-level licence notice detection.
- ``near_duplicates``: near-duplicate clustering with HyperMinHash sketches.
- ``repeated_passages``: duplicate passage detection by merging Burrows-Wheeler transforms.
- ``decontamination``: benchmark contamination detection with suffix arrays.
- ``language_model``: log-probabilities from an n-gram backoff automaton trained on the corpus.
- ``bpe``: byte-level BPE by dynamic programming over prefixes.
- ``token_files``: compact binary files of token ids.
- ``sharding``: equal-sized shards via histogram sort.

``reports`` applies each operator to the tables in an input directory.
"""

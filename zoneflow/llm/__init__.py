"""Operators for preparing language-model training data.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to a
folder of ``documents``, ``conversations`` and ``embeddings`` tables.

* ``bpe`` -- byte-pair encoding and decoding of whole texts
* ``mixing`` -- mixing sources to target weights
* ``toxicity`` -- toxicity scores learned by weak supervision
* ``simhash`` -- near-duplicates by SimHash fingerprints
* ``chat`` -- chat formatting with a loss mask
* ``substrings`` -- removal of repeated passages
* ``language_model`` -- n-gram language-model scores
* ``neighbours`` -- nearest neighbours
* ``embedding_dedup`` -- near-duplicate vectors
* ``secrets`` -- credential scans
* ``centroids`` -- clustering vectors around centroids
* ``url_filter`` -- allowing and blocking pages by URL
* ``hard_negatives`` -- mining hard negatives for training on vectors
"""

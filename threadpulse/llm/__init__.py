"""Text corpus preprocessing for language model training.

* ``url_filter``       allow or block URLs by rule, falling back to boosted trees when no rule matches
* ``quality``          filter documents by text quality and site reputation
* ``line_dedup``       remove lines repeated across many documents
* ``near_duplicates``  group exact and near duplicates
* ``decontamination``  detect benchmark passages, even with a few words replaced
* ``secret_scan``      detect credentials and other high-entropy strings
* ``lm_scoring``       score documents by similarity to a target subset of the corpus
* ``token_counts``     count tokens per document
* ``packing``          pack tokenized documents into training sequences
* ``neighbours``       search embeddings by inner product
* ``embedding_dedup``  group embeddings by cosine similarity
* ``clustering``       cluster embeddings with k-means
* ``importance``       sample documents to match a target distribution
* ``queries``          run each of these on a folder of tables, called as ``query(spark, folder)``

Documents are rows with ``doc_id`` and ``text`` columns. All operators treat null text as empty, never truncate text,
return an empty result for an empty table, and leave other columns unchanged regardless of their names. Each operator
documents how it handles null and duplicate ids. Nothing else in the library depends on this package.
"""

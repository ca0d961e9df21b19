"""Text corpus preparation for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns:

- ``languages``: identify languages from text, markup, URL and host.
- ``lines``: drop lines that are repeated across many documents.
- ``jaccard``: find near duplicates with an exact similarity join.
- ``decontamination``: find test set items inside documents.
- ``licenses``: detect licence notices.
- ``pseudonyms``: replace personal data with keyed, format-preserving pseudonyms.
- ``secrets``: detect credentials and distinguish live ones from copied examples.
- ``syncmers``: fingerprint texts and locate shared passages.
- ``packing``: tokenize documents and pack them into sequences.
- ``sharding``: shuffle deterministically into shards.
- ``warc``: read and write web archives.
- ``prefix_trie``: find common prefixes of conversation turns.
- ``whitening``: decorrelate embeddings.

``queries`` runs these operators on a folder of tables. Nothing else in the library depends on this package.
"""

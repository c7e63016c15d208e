"""Text corpus preparation for language model training. The rest of the library does not depend on this package.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they document,
so extra columns can have any name. Unless an operator says otherwise, null text is treated as empty, a null id is
treated as a regular id, texts are never truncated, and empty input produces empty output.

``quality_rules``    heuristic filters, run as a short-circuit cascade
``cotraining``       a semi-supervised quality classifier trained on few labels
``language_id``      language identification with bit-sliced Bloom filters
``katz``             n-gram language model scores
``simhash``          near-duplicate clustering
``decontamination``  detection of leaked benchmark items, including those with altered names and numbers
``url_lists``        point-in-time URL blocklists, applied as of each page's fetch time
``mixing``           source mixing to target weights
``warc``             web archives with deduplicated payloads
``token_store``      compressed token id files with random access
``bpe``              byte-pair encoding and decoding of independent fragments
``periodic_runs``    detection and removal of repeating word sequences
``hard_negatives``   triplets for contrastive training, mined from embeddings
``queries``          end-to-end jobs over a directory of tables
"""

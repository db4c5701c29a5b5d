"""Prepare text corpora for language model training: cleaning, deduplication, search, mixing and packing.

Operators expect fixed input column names: `doc_id`, `text` and `source` for documents, `vec_id` and
`embedding` for vectors, and `html` for pages. Operators that add columns overwrite any with the same
name and preserve the rest. Nothing else in the library depends on this package.
"""

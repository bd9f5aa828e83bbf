"""Operators for preparing LLM training data from raw web text: filtering, deduplication and tokenization.

The rest of the library does not depend on this subpackage. It requires pyarrow, xxhash and tokenizers as well as PySpark.
"""

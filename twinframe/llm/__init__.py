"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, each operator preserves all input rows and columns and adds its output
columns, overwriting any with the same name. Empty input produces empty output. Nothing else in
twinframe depends on this package.
"""

from twinframe.llm.bpe import compile_lexicon, decode_tokens, encode_texts
from twinframe.llm.embedding_dedup import link_similar_vectors
from twinframe.llm.jaccard import link_similar_texts
from twinframe.llm.licenses import match_templates, scan_licenses
from twinframe.llm.line_dedup import remove_repeated_lines
from twinframe.llm.mixing import mix_to_targets
from twinframe.llm.secret_scan import harvest_examples, learn_formats, scan_secrets
from twinframe.llm.top_k import top_k_search
from twinframe.llm.topics import tag_topics
from twinframe.llm.toxicity import fit_toxicity, score_toxicity
from twinframe.llm.warc import assemble_captures, read_warc, write_warc

__all__ = [
    "assemble_captures",
    "compile_lexicon",
    "decode_tokens",
    "encode_texts",
    "fit_toxicity",
    "harvest_examples",
    "learn_formats",
    "link_similar_texts",
    "link_similar_vectors",
    "match_templates",
    "mix_to_targets",
    "read_warc",
    "remove_repeated_lines",
    "scan_licenses",
    "scan_secrets",
    "score_toxicity",
    "tag_topics",
    "top_k_search",
    "write_warc",
]

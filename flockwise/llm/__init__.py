"""Prepare text corpora for language-model training: filter, deduplicate, clean, encode, archive and shard."""

from flockwise.llm.alignment import align_tokens, count_pairs, score_links
from flockwise.llm.decontamination import (
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from flockwise.llm.fingerprints import add_fingerprints, fingerprint_hex, likeness
from flockwise.llm.kernels.char_cnn import SecretModel
from flockwise.llm.kernels.context_mixing import Contexts
from flockwise.llm.kernels.minhash import MinHash
from flockwise.llm.kernels.one_permutation import Fingerprinter
from flockwise.llm.kernels.spaced_seeds import SpacedSeeds
from flockwise.llm.lm_scoring import LanguageModel, score_texts, train_language_model
from flockwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from flockwise.llm.pieces import decode_pieces, encode_pieces
from flockwise.llm.prefix_trie import PrefixTrie, build_trie, end_digests
from flockwise.llm.quality import (
    Rule,
    filter_by_quality,
    judge_quality,
    quality_sketches,
    quality_thresholds,
    text_measures,
)
from flockwise.llm.quotations import link_quotations
from flockwise.llm.secret_examples import starter_findings
from flockwise.llm.secret_scan import (
    redact_secrets,
    scan_secrets,
    secret_candidates,
    train_secret_model,
)
from flockwise.llm.sharding import assign_shards, write_shards
from flockwise.llm.token_counts import count_tokens
from flockwise.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)

__all__ = [
    "Contexts",
    "Fingerprinter",
    "LanguageModel",
    "MinHash",
    "PrefixTrie",
    "Rule",
    "SecretModel",
    "SpacedSeeds",
    "add_fingerprints",
    "align_tokens",
    "assign_shards",
    "benchmark_overlaps",
    "build_trie",
    "count_pairs",
    "count_tokens",
    "decode_pieces",
    "drop_contaminated",
    "drop_near_duplicates",
    "encode_pieces",
    "end_digests",
    "filter_by_quality",
    "fingerprint_hex",
    "flag_contaminated",
    "judge_quality",
    "likeness",
    "link_quotations",
    "near_duplicate_groups",
    "normalise_archives",
    "quality_sketches",
    "quality_thresholds",
    "read_index",
    "read_records",
    "redact_secrets",
    "scan_secrets",
    "score_links",
    "score_texts",
    "secret_candidates",
    "starter_findings",
    "text_measures",
    "train_language_model",
    "train_secret_model",
    "write_archives",
    "write_shards",
]

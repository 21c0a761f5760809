"""Prepare a text corpus for training language models: filter, deduplicate, mix, pack and search."""

import sys

from pyspark import cloudpickle

from wordwash.llm.licenses import scan_licenses
from wordwash.llm.line_dedup import drop_repeated_lines, repeated_runs
from wordwash.llm.mixing import allot_budgets, mix
from wordwash.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wordwash.llm.neighbours import NeighbourIndex
from wordwash.llm.packing import assemble_sequences, cut_pieces, pack
from wordwash.llm.quality import QualityModel, fit_quality, keep_good, score_quality
from wordwash.llm.sharding import assign_shards, write_shards
from wordwash.llm.url_rules import judge_urls
from wordwash.llm.winnowing import (
    fingerprint_documents,
    likeness,
    shared_passages,
    winnow,
)

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "NeighbourIndex",
    "QualityModel",
    "allot_budgets",
    "assemble_sequences",
    "assign_shards",
    "cut_pieces",
    "drop_near_duplicates",
    "drop_repeated_lines",
    "fingerprint_documents",
    "fit_quality",
    "judge_urls",
    "keep_good",
    "likeness",
    "mix",
    "near_duplicate_groups",
    "pack",
    "repeated_runs",
    "scan_licenses",
    "score_quality",
    "shared_passages",
    "winnow",
    "write_shards",
]

"""Clean and analyse short posts with PySpark, in batch or streaming mode."""

from wordwash.models.tagger import Tagger, lemmatize_in_context
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.counts import word_count
from wordwash.operators.lexicon import (
    lemmatize,
    lemmatize_with_suffix_rules,
    pos_filter,
)
from wordwash.operators.records import decode, encode
from wordwash.streaming.cleaning import CleaningStream
from wordwash.streaming.settings import Settings

__all__ = [
    "Cleaner",
    "CleaningStream",
    "Settings",
    "Tagger",
    "decode",
    "encode",
    "lemmatize",
    "lemmatize_in_context",
    "lemmatize_with_suffix_rules",
    "pos_filter",
    "word_count",
]

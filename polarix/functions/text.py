"""Text cleaning, tokenising and stop-word removal as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed English stop list of the comparison job (179 entries, in its order).
# Entries with an apostrophe never match, because normalising blanks apostrophes.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've",
    "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself",
    "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them",
    "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "that'll",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has",
    "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once",
    "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "don't", "should", "should've", "now",
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn",
    "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
)


def normalize(text: Column) -> Column:
    """Lower-case, then replace every code point other than a-z with one space.

    Nothing is trimmed or collapsed, so the length in code points is kept except
    where lower-casing lengthens a character (dotted capital I gives 'i' plus a
    combining dot, which then becomes a space).
    """
    return F.regexp_replace(F.lower(text), "[^a-z]", " ")


def tokenize(text: Column) -> Column:
    """The maximal runs of a-z, in order, repeats and one-letter words kept."""
    return F.regexp_extract_all(text, F.lit("[a-z]+"), 0)


def remove_stop_words(words: Column, stop_words=STOP_WORDS) -> Column:
    """Drop listed words, keeping the order and repeats of the others.

    ``array_except`` is not used on purpose: it would also drop repeats.
    """
    stop = list(stop_words)
    return F.filter(words, lambda w: ~w.isin(stop))

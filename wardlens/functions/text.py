"""Text tokenisation. Null text is treated as empty, and no Unicode normalisation is applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, numbers and the underscore. Java's \w does not match accented characters.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# The only separator that lowercasing can introduce into a token: 'İ' becomes 'i' plus this combining mark.
_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"

# Standard English stop words, with contractions split at the apostrophe to match the tokeniser.
ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is are
    was were be been being have has had having do does did doing a an the and but if or because as until while
    of at by for with about against between into through during before after above below to from up down in out
    on off over under again further then once here there when where why how all any both each few more most
    other some such no nor not only own same so than too very s t can will just don should now d ll m o re ve y
    ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn weren won wouldn
""".split()


def lowercase(text: Column | str) -> Column:
    """Lowercase text using the default Unicode case mapping."""
    return F.lower(F.coalesce(text, F.lit("")))


def tokenize(text: Column | str) -> Column:
    """Extract maximal runs of word characters, preserving order and duplicates."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words. Matching is case-sensitive: 'the' is removed but 'The' is kept."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def clean_tokens(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Tokenise text and remove stop words, preserving case."""
    return remove_stop_words(tokenize(text), stop_words)


def topic_tokens(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Tokenise text for topic models, lowercasing first so stop words are removed regardless of case."""
    return clean_tokens(lowercase(text), stop_words)


def risk_terms(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Extract terms for risk models: remove stop words, lowercase, then keep terms of at least two characters."""
    cleaned_text = F.lower(F.array_join(clean_tokens(text, stop_words), " "))
    terms = F.split(F.replace(cleaned_text, F.lit(_DOT_ABOVE), F.lit(" ")), " ")
    return F.filter(terms, lambda term: F.length(term) >= 2)

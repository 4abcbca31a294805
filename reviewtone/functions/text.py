"""Tokenization, stop word removal and lemmatization as array expressions."""

import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    crc32,
    exists,
    expr,
    lower,
    regexp_replace,
    rtrim,
    sha2,
    split,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
)

from reviewtone.functions.numbers import ColumnOrName, column, collection_literal

# Spark MLlib's 181 default English stop words, hard-coded because saved models depend on them.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
    hers herself it its itself they them their theirs themselves what which who whom this that these
    those am is are was were be been being have has had having do does did doing a an the and but if or
    because as until while of at by for with about against between into through during before after
    above below to from up down in out on off over under again further then once here there when where
    why how all any both each few more most other some such no nor not only own same so than too very
    s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
    they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
    weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
    couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's would
    """.split())

# Standalone negation words. Tokens ending in n't also count as negations.
NEGATIONS = ("no", "nor", "not", "cannot")


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using full Unicode case mapping. The root collation makes this independent of the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def tokens(text: ColumnOrName) -> Column:
    """Lowercase text and split it on each ASCII whitespace character, like MLlib's ``Tokenizer``.

    Punctuation stays attached. Leading and repeated whitespace produces empty tokens, trailing
    whitespace does not, and an empty string produces a single empty token.
    """
    # Splitting on a literal space uses the JVM's fast path; a regex character class does not.
    normalized = rtrim(regexp_replace(lower_case(text), r"[\t-\r]", " "))
    return when(column(text).rlike(r"^\s+\z"), array()).otherwise(
        split(normalized, " ")
    )


def remove_words(tokens_col: str, words: Iterable[str]) -> Column:
    """Remove ``words`` from the array column named ``tokens_col``, preserving token order."""
    # Build one SQL expression to avoid a JVM call per word. Catalyst converts the IN list to a hash set.
    in_list = ", ".join(_to_sql_literal(word) for word in sorted(set(words)))
    return (
        expr(f"filter(`{tokens_col}`, token -> token NOT IN ({in_list}))")
        if in_list
        else col(tokens_col)
    )


def replace_words(words: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply ``replacements`` to the tokens in a single pass, leaving unmatched tokens unchanged."""
    # Spark map lookups are linear scans, so shard the entries into many small maps by CRC32.
    shards = [{} for _ in range(len(replacements) // 2 + 1)]
    for word, replacement in replacements.items():
        shards[zlib.crc32(word.encode()) % len(shards)][word] = replacement
    shard_maps = collection_literal(shards, "array<map<string,string>>")

    def replace_word(word: Column) -> Column:
        shard = shard_maps[(crc32(word.cast("binary")) % len(shards)).cast("int")]
        return coalesce(try_element_at(shard, word), word)

    return transform(words, replace_word)


def has_negation(words: ColumnOrName) -> Column:
    """Check whether any token is a negation."""
    return exists(words, lambda word: word.isin(*NEGATIONS) | word.endswith("n't"))


def content_digest(*columns: ColumnOrName) -> Column:
    """Compute a SHA-256 digest that matches exactly when all ``columns`` match under null-safe equality.

    Use it as a join key to avoid shuffling full texts.
    """
    return unhex(sha2(to_json(array(*columns)), 256))


def _to_sql_literal(word: str) -> str:
    """Convert any string to a SQL literal. Hex encoding avoids escaping rules and variable substitution."""
    return (
        f"'{word}'" if word.isalnum() else f"CAST(X'{word.encode().hex()}' AS STRING)"
    )

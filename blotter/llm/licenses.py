"""Licence detection using an exact set-similarity join of text blocks and templates (PPJoin; Xiao et al., 2008).

Tokens are sorted by ascending corpus frequency. A block that meets the containment threshold must contain a token
from the template's prefix, so only prefix tokens are indexed. Uses only built-in Spark functions.
"""

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    element_at,
    explode,
    expr,
    forall,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from blotter.functions.text import column_named
from blotter.llm.identity import document_key
from blotter.operators.bounded import create_local_df
from blotter.operators.columns import with_columns_once
from blotter.operators.joins import lookup_join

# Maps phrases to labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for the names and boilerplate of common licences. Names have at most four words, so every
# word must match at the default threshold.
TEMPLATES = (
    ("agpl", "Affero General Public License"),
    ("apache", "under the Apache License"),
    ("apache", "SPDX-License-Identifier: Apache"),
    (
        "apache",
        "Apache License, Version 2.0; you may not use this file except in compliance with the License",
    ),
    ("bsd", "under the BSD License"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "licensed under CC BY"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "mpl",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    ("reserved", "All rights reserved"),
    ("reserved", "Alle Rechte vorbehalten"),
    ("reserved", "Todos los derechos reservados"),
    ("reserved", "Tous droits réservés"),
    (
        "reserved",
        "No part of this publication may be reproduced, stored in a retrieval system, or transmitted",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
_COMPOUND = f"{_WORD}(?:(?:-|: ){_WORD})+"


def tokenise(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z. Null gives no tokens."""
    text = text.cast("string")
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    lowered = when(length(text) == octet_length(text), lower(text))
    return _extract_raw_words(
        lowered.otherwise(
            translate(text, string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find (block, template) pairs where the block contains at least `threshold` of the template's distinct words.

    Returns the document key, block_start (0-based word offset), template (index into `templates`), label,
    containment, `compact` and `in_order`. `compact` is true if the threshold is met, in any word order, within a
    window 25% longer than the template. `in_order` is true if it is met by words in template order, with gaps of any
    size, and compounds such as BY-SA are intact, which prevents false positives from an unrelated "sa".

    Blocks are twice the size of the largest window and overlap by 50%, so a notice always fits within one block
    regardless of line breaks. Texts and templates without words never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1.")
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = create_local_df(
        docs.sparkSession, template_rows, "template int, label string, notice string"
    )
    compounds = transform(
        regexp_extract_all("notice", lit(_COMPOUND), 0),
        lambda x: _join_with_padding(tokenise(x)),
    )
    templates_df = templates_df.select(
        "template",
        "label",
        tokenise(col("notice")).alias("notice"),
        compounds.alias("compounds"),
    )
    templates_df = templates_df.withColumns(
        {
            "stretch": expr("int(size(notice) * 1.25)"),
            "wording": array_distinct("notice"),
        }
    )
    notices = templates_df.collect()
    texts_df = docs.select(document_key(doc_id, text), column_named(text).alias("text"))
    corpus_df = with_columns_once(texts_df, {"words": tokenise(col("text"))}).drop(
        "text"
    )
    token_order = _array_literal(
        _sort_by_frequency(
            corpus_df, {token for row in notices for token in row.notice}
        )
    )

    index_df = (
        templates_df.withColumn("notice", array_intersect(token_order, "notice"))
        .withColumn("needed", expr(f"int(ceil(size(notice) * {threshold}BD))"))
        .selectExpr(
            "*",
            "posexplode(slice(notice, 1, size(notice) - needed + 1)) AS (notice_place, token)",
        )
    )
    prefix_tokens = _array_literal(
        sorted({row.token for row in index_df.select("token").collect()})
    )
    stride = max([1, *(row.stretch for row in notices)])
    blocks_expr = f"transform(sequence(0, size(words) - 1, {stride}), at -> struct(at, slice(words, at + 1, {2 * stride})))"
    blocks_df = (
        corpus_df.filter(arrays_overlap("words", prefix_tokens))
        .selectExpr("key", f"inline({blocks_expr}) AS (block_start, block)")
        .filter(arrays_overlap("block", prefix_tokens))
    )
    probes_df = with_columns_once(
        blocks_df, {"tokens": array_intersect(token_order, "block")}
    )

    length_filter = "size(tokens) >= needed"
    positional_filter = (
        "least(size(tokens) - place, size(notice) - notice_place) >= needed"
    )
    # The join emits a pair once per shared prefix token; deduplicate by keeping only the first.
    overlap_filter = "shared[0] = token AND size(shared) >= needed"
    window_matches = (
        "size(array_intersect(shared, slice(block, at, stretch))) >= needed"
    )
    compounds_intact = forall(
        "compounds",
        lambda compound: contains(_join_with_padding(col("block")), compound),
    )
    return (
        lookup_join(
            probes_df.selectExpr("*", "posexplode(tokens) AS (place, token)"),
            index_df,
            ["token"],
        )
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("shared", array_intersect("notice", "tokens"))
        .filter(overlap_filter)
        .withColumn("containment", size("shared") / size("notice"))
        .withColumn(
            "compact", expr(f"exists(sequence(1, size(block)), at -> {window_matches})")
        )
        .withColumn(
            "in_order",
            compounds_intact
            & (_lcs_length(col("wording"), col("block")) >= col("needed")),
        )
        .select(
            "key",
            "block_start",
            "template",
            "label",
            "containment",
            "compact",
            "in_order",
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan each document for licence phrases and templates.

    Returns doc_id, n_words, phrases (word offset and label of each match), labels (sorted, from both phrases and
    templates) and score. A template matches if a block from `find_matching_blocks` is `compact` or `in_order`. The
    score is 1 if a phrase matches, otherwise the highest containment among those blocks, or 0 if there are none.

    Null and empty texts have no words or labels, and long texts are not truncated. Rows with null or
    duplicate ids each get the result for their own text. Other columns are ignored.
    """
    grouped_matches = (
        find_matching_blocks(docs, templates, threshold, doc_id, text)
        .filter("in_order OR compact")
        .groupBy("key")
    )
    matches_df = grouped_matches.agg(
        collect_set("label").alias("matched"), F.max("containment").alias("containment")
    )
    texts_df = docs.select(
        document_key(doc_id, text), column_named(text).cast("string").alias("text")
    )
    # Prefilter with a regex: most texts contain no phrase and only need a word count.
    is_candidate = col("text").rlike(
        "(?i)" + "|".join(re.sub(r"[\W_]+", r"[\\W_]*", phrase) for phrase in phrases)
    )
    tokenised_df = with_columns_once(
        texts_df, {"words": when(is_candidate, tokenise(col("text")))}
    )
    positions = [
        _find_phrase_positions(phrase, label) for phrase, label in phrases.items()
    ]
    empty_array = array().cast("array<struct<word: int, label: string>>")
    sorted_phrases = sort_array(concat(empty_array, *positions)).alias("phrases")
    phrases_df = tokenised_df.select(
        "key", size(_extract_raw_words(col("text"))).alias("n_words"), sorted_phrases
    )
    return lookup_join(phrases_df, matches_df, ["key"], "left").selectExpr(
        "key.id AS doc_id",
        "n_words",
        "phrases",
        "array_sort(array_union(phrases.label, coalesce(matched, array()))) AS labels",
        "if(size(phrases) > 0, 1D, coalesce(containment, 0D)) AS score",
    )


def _extract_raw_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def _sort_by_frequency(corpus_df: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other tokens cannot match a template."""
    tokens_df = corpus_df.select(explode("words").alias("token")).filter(
        col("token").isin(sorted(vocabulary))
    )
    counts = dict(tokens_df.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _array_literal(tokens: Sequence[str]) -> Column:
    return split(lit(" ".join(tokens)), " ")


def _join_with_padding(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _lcs_length(template_words: Column, block: Column) -> Column:
    """Return the longest common subsequence length of `block` and `template_words`, which must have no duplicates."""
    positions = array_remove(
        transform(block, lambda word: array_position(template_words, word).cast("int")),
        0,
    )

    def update_lengths(lengths: Column, pos: Column) -> Column:
        return transform(
            lengths,
            lambda n, i: greatest(n, when(i >= pos, element_at(lengths, pos) + 1)),
        )

    return array_max(
        aggregate(
            positions, array_repeat(lit(0), size(template_words) + 1), update_lengths
        )
    )


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return the word offset and label of each occurrence of `phrase` in the nullable `words` column."""
    tokens = tokenise(lit(phrase))
    starts = sequence(lit(0), size("words") - 1)
    match_starts = F.filter(
        starts, lambda pos: F.slice("words", pos + 1, size(tokens)) == tokens
    )
    matches = transform(
        match_starts, lambda pos: struct(pos.alias("word"), lit(label).alias("label"))
    )
    return when(size("words") > 0, matches).otherwise(array())

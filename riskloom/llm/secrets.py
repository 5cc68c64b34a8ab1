"""Secret scanning: a permissive regex finds candidates, and a random forest removes the false positives.

Candidates, features and the forest itself are all SQL expressions, so scanning runs entirely in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.forest import fit_forest, repartition_for_fit
from riskloom.models.trees import Split, Tree

CONTEXT_CHARS = 40

# Characters allowed in a credential: printable ASCII excluding quotes, brackets and separators.
_VALUE = r"[A-Za-z0-9!#$%&*+./?@^_~-]"
# Assignment prefix before a value. The capture group is the padding: any spaces or tabs after the first.
_ASSIGNMENT = r"""(?:=>|[=:])[ \t]?([ \t]*+)["']?"""
# Text up to the next candidate. Consumes the assignment prefix because a lookbehind cannot match unbounded whitespace.
_PIECE = rf"(?s).+?(?:(?<!{_VALUE})(?={_VALUE}{{16}})(?<!\p{{L}})|{_ASSIGNMENT}(?={_VALUE}{{8}})|\z)"
_CANDIDATE = rf"""^(?:{_VALUE}+(?=["'])|{_VALUE}*[A-Za-z0-9+/_-](?:==?(?!{_VALUE}))?|{_VALUE}+)"""

# Keywords in a candidate's context or path that make it more or less likely to be a real secret.
_CREDENTIAL_WORDS = "token|secret|password|passwd|pwd|key|credential|auth|bearer"
_IDENTIFIER_WORDS = "commit|sha1|sha256|md5|checksum|digest|hash|uuid|etag|revision|id"
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder"
_EXAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme"
_SETTINGS_PATHS = r"\.env|config|settings|secret|credential|deploy|\.ya?ml|\.properties"


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract runs of 16 or more credential characters, or 8 or more after ``=``, ``:`` or ``=>``.

    The operator and the value may be separated by any number of spaces and tabs, then an optional quote. This
    padding does not count towards ``CONTEXT_CHARS``, so the context still includes the name of an aligned setting.

    Returns ``doc_id``, ``path``, ``start`` (zero-based character offset), ``candidate``, and the ``before`` and
    ``after`` context. Trailing punctuation is excluded from unquoted candidates. Texts are never truncated; null
    and empty texts yield no candidates, and a null path becomes an empty string. Duplicate rows are reported once,
    null ids are preserved, and other columns are ignored.
    """
    segments_df = docs.select(
        "doc_id",
        F.coalesce(F.col(path_col), F.lit("")).alias("path"),
        F.xxhash64("text").alias("version"),
        F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(_PIECE), 0).alias(
            "pieces"
        ),
    ).select(
        "doc_id",
        "path",
        "version",
        F.posexplode(F.when(F.size("pieces") > 1, F.col("pieces"))),
    )
    # Every segment except the first starts with a candidate and extends to the start of the next one.
    candidate = F.when(F.col("pos") > 0, F.regexp_extract("col", _CANDIDATE, 0))
    padding = F.length(F.regexp_extract("col", rf"{_ASSIGNMENT}\z", 1))
    candidates_df = segments_df.withColumn("candidate", candidate).withColumns(
        {
            "length": F.length("col"),
            "after": F.substring("col", F.length("candidate") + 1, CONTEXT_CHARS),
            "ending": F.right("col", padding + CONTEXT_CHARS),
        }
    )
    doc_window = Window.partitionBy("doc_id", "path", "version").orderBy("pos")
    start = F.sum("length").over(doc_window) - F.col("length") - 1
    return (
        candidates_df.drop("col")
        .distinct()
        .withColumns({"start": start, "before": F.lag("ending").over(doc_window)})
        .where(F.col("pos") > 0)
        .select("doc_id", "path", "start", "candidate", "before", "after")
    )


def find_common_words(docs: DataFrame, vocab_size: int = 5_000) -> list[str]:
    """Return the ``vocab_size`` most frequent words in the corpus (runs of 3 to 12 lowercase ASCII letters)."""
    words_df = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit("[a-z]{3,}"), 0)).alias("word")
    )
    counts_df = words_df.where(F.octet_length("word") <= 12).groupBy("word").count()
    return [
        row.word
        for row in counts_df.orderBy(F.desc("count"), "word")
        .limit(vocab_size)
        .collect()
    ]


def candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the feature expressions for the output of ``find_candidates``. Null strings are treated as empty."""
    value, path, before, after = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "path", "before", "after")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    unmatched_chars = F.regexp_replace(
        F.lower(value), _build_trie_regex(sorted(set(dictionary))), ""
    )
    features = {
        "length": length,
        "letter_digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "digit_digit_transitions": match_rate("[0-9](?=[0-9])"),
        "same_character_transitions": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": (F.length(value) - F.length(unmatched_chars)) / length,
        "example_path": path.rlike(f"(?i){_EXAMPLE_PATHS}"),
        "settings_path": path.rlike(f"(?i){_SETTINGS_PATHS}"),
        "assigned": before.rlike(rf"{_ASSIGNMENT}\z"),
        "credential_before": before.rlike(rf"(?i)(?:{_CREDENTIAL_WORDS})\w*\W*\z"),
        "identifier_before": before.rlike(
            rf"(?i)(?<![a-z])(?:{_IDENTIFIER_WORDS})\W*\z"
        ),
        "example_nearby": F.concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![\w.@])(?:{_EXAMPLE_WORDS})"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


@dataclass(frozen=True)
class SecretForest:
    """A random forest that separates real secrets from false positives, with the dictionary used in training."""

    trees: Sequence[Tree]
    dictionary: Sequence[str]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Return the ``find_candidates`` columns plus ``score`` (mean tree output) and ``is_secret`` (score >= 0.5)."""
        candidate_cols = ["doc_id", "path", "start", "candidate", "before", "after"]
        features = candidate_features(self.dictionary)
        trees_sql = ", ".join(_tree_to_sql(tree, list(features)) for tree in self.trees)
        # Sum with a higher-order function so codegen does not inline all trees into one method too large to compile.
        score = F.expr(
            f"aggregate(array({trees_sql}), 0D, (total, vote) -> total + vote)"
        ) / len(self.trees)
        scored_df = (
            findings.select(*candidate_cols)
            .withColumns(features)
            .select(*candidate_cols, score.alias("score"))
        )
        return scored_df.withColumn("is_secret", F.col("score") >= 0.5)


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 24,
    depth: int = 8,
    max_examples: int = 50_000,
    seed: int = 42,
) -> SecretForest:
    """Fit a forest on ``find_candidates`` rows with a ``label`` column (1 for a real secret, 0 otherwise).

    Training uses a seeded sample of at most ``max_examples`` distinct findings and ignores other label values.
    If there are no labelled findings, nothing can be ruled out, so every candidate scores 0.5 and is flagged.
    """
    labelled_df = findings.where(F.col("label").isin(0, 1)).select(
        "path", "candidate", "before", "after", "label"
    )
    sample_df = (
        labelled_df.distinct()
        .orderBy(F.xxhash64(*labelled_df.columns, F.lit(seed)))
        .limit(max_examples)
    )
    features = candidate_features(dictionary)
    train_df = (
        repartition_for_fit(sample_df)
        .withColumns(features)
        .select("label", *features)
        .persist()
    )
    try:
        trees = (
            fit_forest(train_df, list(features), n_trees, depth, seed)
            if train_df.count()
            else [0.5]
        )
    finally:
        train_df.unpersist()
    return SecretForest(trees, dictionary)


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path_col: str = "source"
) -> DataFrame:
    """Return one row per candidate in ``docs`` with the forest's prediction. See ``find_candidates`` for edge cases."""
    return forest.judge(find_candidates(docs, path_col))


def _tree_to_sql(tree: Tree, feature_names: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql, right_sql = (
        _tree_to_sql(child, feature_names) for child in (tree.at_most, tree.above)
    )
    return f"if({feature_names[tree.place]} <= {tree.threshold!r}D, {left_sql}, {right_sql})"


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match trie regex from sorted ``words``, so matching cost is independent of the word count."""
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""

"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned to explain each score.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. Only discriminative terms get their own dimension,
and all other words share one. Otherwise unrelated word overlap between two texts would outweigh a few toxic terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.block_max import BlockMaxIndex
from riskloom.llm.frames import sample_labelled_examples
from riskloom.llm.logistic import sigmoid
from riskloom.llm.terms import count_terms, select_discriminative_terms, term_counts
from riskloom.llm.text import chunk_batches, run_starts, text_udf
from riskloom.session import checkpointed

_RESULT_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id bigint, label int, cosine double>>"


class ExampleIndex(NamedTuple):
    """Search index of the labelled examples that contain any of the ``terms``, keyed by position in ``ids``."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray

    def search(
        self, texts: pa.Array, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text index, term indices, ``k`` nearest examples, cosine similarities) for each text with a term."""
        text_indices, term_indices, counts = count_terms(self.terms, texts)
        weights = normalised_tfidf(text_indices, counts, self.idf[term_indices])
        for start, end in pairwise([*run_starts(text_indices), len(text_indices)]):
            yield text_indices[start], term_indices[start:end], *self.index.nearest(
                term_indices[start:end], weights[start:end], k
            )

    def vote(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic vote share, weighted by ``(1 - distance) ** 2``, with a prior of one full non-toxic vote."""
        weights = cosines**2
        return weights @ self.labels[neighbours] / (weights.sum() + 1)


class ToxicityModel(NamedTuple):
    """An example index and the logistic calibration that maps the vote of ``k`` neighbours to a probability."""

    examples: ExampleIndex
    k: int
    slope: float
    intercept: float

    def probability(self, vote: float) -> float:
        return sigmoid(self.slope * vote + self.intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    seed: int = 42,
) -> ToxicityModel:
    """Index labelled documents (``labels``: ``doc_id``, ``label`` 1 for toxic) and calibrate their votes.

    ``max_examples`` and ``max_terms`` limit the size of the broadcast index; see ``sample_labelled_examples`` for
    sampling and invalid label handling. IDF is computed over all of ``docs``. Calibration uses leave-one-out
    votes. Unless both labels occur, every text is scored at the smoothed toxic rate, or 0.5 if there are no examples.
    """
    sample = checkpointed(sample_labelled_examples(docs, labels, max_examples, seed))
    terms = select_discriminative_terms(sample, max_terms)
    examples = _index_examples(sample, terms, _compute_term_idf(docs, terms))
    votes = sample.mapInArrow(
        partial(_leave_one_out_votes, examples, k), "vote double, label int"
    ).toArrow()
    votes = votes.sort_by([("vote", "ascending"), ("label", "ascending")])
    return ToxicityModel(
        examples,
        k,
        *fit_platt_scaling(votes["vote"].to_numpy(), votes["label"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity ``score``, matched ``terms`` and nearest ``neighbours`` to every row of ``docs``.

    The result depends only on the full text, so duplicate rows get identical results. Ties between neighbours
    are broken by index order. Texts without a matched term, including null and empty ones, have no neighbours
    and get the calibrated score for a vote of zero. Existing columns with the same names are replaced.
    """
    result = text_udf(partial(_score_texts, model), _RESULT_SCHEMA)("text")
    return docs.withColumns(
        {name: result[name] for name in ("score", "terms", "neighbours")}
    )


def normalised_tfidf(
    text_indices: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF weights with log-scaled term frequency, L2-normalised per text."""
    weights = (1 + np.log(counts)) * idf
    return weights / np.sqrt(np.bincount(text_indices, weights**2))[text_indices]


def fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept, smoothing the targets so both stay finite when the votes are separable."""
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    design_matrix = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return float(coefficients[0]), float(coefficients[1])


def _compute_term_idf(docs: DataFrame, terms: list[str]) -> np.ndarray:
    counts = (
        docs.select(F.explode(term_counts("text", terms)["term"]).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(len(terms) + 1)
    doc_frequencies[counts["term"].to_numpy()] = counts["count"].to_numpy()
    # The last index represents out-of-vocabulary words, which occur in nearly every document.
    return np.append(1 + np.log((1 + docs.count()) / (1 + doc_frequencies[:-1])), 1)


def _index_examples(
    sample: DataFrame, terms: list[str], idf: np.ndarray
) -> ExampleIndex:
    # Sorting by terms puts similar examples into the same blocks, which tightens the block-max bounds.
    vectors = checkpointed(
        sample.select("doc_id", "label", term_counts("text", terms).alias("held"))
    )
    table = (
        vectors.where(F.size("held") > 0)
        .orderBy(F.col("held.term"), "doc_id", "held", "label")
        .toArrow()
    )
    term_vectors = table["held"].combine_chunks()
    text_indices = term_vectors.value_parent_indices().to_numpy()
    term_indices, counts = (
        column.to_numpy() for column in term_vectors.flatten().flatten()
    )
    index = BlockMaxIndex(
        text_indices,
        term_indices,
        normalised_tfidf(text_indices, counts, idf[term_indices]),
    )
    return ExampleIndex(
        pa.array(terms, pa.string()),
        idf,
        index,
        table["doc_id"].to_numpy(),
        table["label"].to_numpy(),
    )


def _leave_one_out_votes(
    examples: ExampleIndex, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        votes = np.zeros(len(chunk))
        for text_index, _, neighbours, cosines in examples.search(chunk["text"], k + 1):
            non_self_indices = np.flatnonzero(
                examples.ids[neighbours] != doc_ids[text_index]
            )[:k]
            votes[text_index] = examples.vote(
                neighbours[non_self_indices], cosines[non_self_indices]
            )
        yield pa.record_batch({"vote": votes, "label": chunk["label"]})


def _score_texts(model: ToxicityModel, texts: pa.Array) -> list[tuple]:
    examples = model.examples
    results = [(model.probability(0.0), [], [])] * len(texts)
    for text_index, term_indices, neighbours, cosines in examples.search(
        texts, model.k
    ):
        neighbour_rows = zip(
            examples.ids[neighbours].tolist(),
            examples.labels[neighbours].tolist(),
            cosines.tolist(),
            strict=True,
        )
        score = model.probability(examples.vote(neighbours, cosines))
        results[text_index] = (
            score,
            examples.terms.take(
                term_indices[term_indices < len(examples.terms)]
            ).to_pylist(),
            list(neighbour_rows),
        )
    return results

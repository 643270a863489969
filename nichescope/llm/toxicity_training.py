"""Train a toxicity lexicon and its weights from document-level labels."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from nichescope.llm import arrays
from nichescope.llm.execution import (
    make_batch_udf,
    limit_arrow_batch_size,
    materialize_to_storage,
    sanitize_text,
)
from nichescope.llm.levenshtein import Term
from nichescope.llm.toxicity import (
    CONTEXT_WEIGHTS,
    LexiconMatcher,
    ToxicityModel,
    WordTokenizer,
    max_edit_distance,
)
from nichescope.llm.words import word_ngrams
from nichescope.operators.dedup import first_per_key
from nichescope.operators.frames import aggregate

_STEM_LENGTHS = range(3, 8)
# Log-likelihood ratio thresholds: the minimum for any term, and a stem's minimum gain over the best term it prefixes.
_MIN_EVIDENCE, _MIN_STEM_GAIN = 6.5, 3.0
_MIN_PRECISION = 0.6
_MIN_CREDIT = 0.08
_MISSPELLING_WEIGHT = 0.6
_PRIOR_LOG_ODDS = 1.5
_MAX_LOG_ODDS = 3.0
_PRIOR_BACKGROUND = -3.0
# Penalties on an isolated match: one for weak evidence, and one for stems, which can also prefix benign words.
_PRIOR_ISOLATION_PENALTIES = 0.5, 4.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_examples` labelled documents, sampled by id hash.

    Up to `max_terms` words and prefixes that are much more likely in toxic texts become candidates. Those that
    merely co-occur with stronger terms are dropped, and the rest are fitted jointly with the context weights. A
    term's misspellings are down-weighted according to how many rare, benign words resemble it.

    Null labels and ids are ignored, and a document with conflicting labels counts as toxic. Exact duplicates and
    most near-duplicates count once. Without toxic examples the lexicon is empty and all texts get the same low score.
    """
    examples = _sample_examples(
        documents, labels, id_column, text_column, label_column, max_examples
    )
    counts = examples.mapInArrow(
        _count_terms,
        "text string, is_stem boolean, toxic long, clean long, variety long",
    )
    sum_exprs = {name: f"sum({name})" for name in ("toxic", "clean", "variety")}
    counts = materialize_to_storage(aggregate(counts, ["text", "is_stem"], **sum_exprs))
    evidence = _filter_by_attribution(
        examples, _select_candidate_terms(counts, max_terms)
    )
    exact_log_odds, isolation_penalties, context_weights, background = _fit_weights(
        examples, evidence
    )

    terms = [
        term._replace(max_edits=max_edit_distance(term.text, term.is_stem))
        for term in evidence
    ]
    lookalikes = _lookalikes(counts, terms)
    # Estimate the number of unseen lookalikes from those seen exactly once (Good-Turing).
    unseen_counts = np.array(
        [
            sum(count == 1 for count in lookalikes[term_id].values())
            for term_id in range(len(terms))
        ]
    )
    misspelling_probs = (
        _MISSPELLING_WEIGHT * _sigmoid(exact_log_odds) / (1 + unseen_counts) ** 2
    )
    return ToxicityModel(
        terms=terms,
        exact=exact_log_odds.tolist(),
        misspelled=np.log(misspelling_probs / (1 - misspelling_probs)).tolist(),
        doubt=isolation_penalties.tolist(),
        lookalikes=frozenset(word for words in lookalikes.values() for word in words),
        context=dict(zip(CONTEXT_WEIGHTS, context_weights.tolist())),
        background=background,
    )


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    max_examples: int,
) -> DataFrame:
    labelled = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    sampled = (
        aggregate(labelled, ["id"], toxic="max(toxic)")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = limit_arrow_batch_size(documents).select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    dedup_key = xxhash64(
        make_batch_udf(lambda: _compute_minhashes, "long")(col("text")), "toxic"
    )
    examples = texts.join(broadcast(sampled), "id").select(
        dedup_key.alias("example"), "text", "toxic"
    )
    return materialize_to_storage(first_per_key(examples, ["example"], "text"))


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return one MinHash per text. Near-duplicates are likely to get the same value."""
    minhashes = []
    for ngrams, offsets in (
        word_ngrams(chunk, 5) for chunk in arrays.iter_chunks(texts)
    ):
        minhashes += [
            text_ngrams.min(initial=2**64 - 1)
            for text_ngrams in np.split(ngrams, offsets[1:-1])
        ]
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean examples that contain each word and each stem (a prefix of a longer word).

    `variety` is floor(log2(number of distinct words with the prefix)), summed over the toxic examples.
    """
    tokenizer = WordTokenizer()
    for batch in batches:
        words, word_counts = [], []
        for text, _, starts, ends, offsets in map(
            tokenizer.read, arrays.iter_chunks(batch["text"])
        ):
            words.append(
                pa.array(
                    [
                        text[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.string(),
                )
            )
            word_counts.append(np.diff(offsets))
        words = pa.concat_arrays(words).dictionary_encode()
        token_rows = np.repeat(np.arange(len(batch)), np.concatenate(word_counts))
        word_row_keys = np.sort(
            words.indices.to_numpy().astype(np.int64) * len(batch) + token_rows
        )
        word_ids, word_rows = np.divmod(
            word_row_keys[arrays.run_start_mask(word_row_keys)], len(batch)
        )
        lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for length in (None, *_STEM_LENGTHS):
            terms = (
                words.dictionary
                if length is None
                else pc.utf8_slice_codeunits(words.dictionary, 0, length)
            )
            terms = terms.dictionary_encode()
            is_longer = lengths > (length or 0)
            term_row_keys = (
                terms.indices.to_numpy().astype(np.int64)[word_ids[is_longer]]
                * len(batch)
                + word_rows[is_longer]
            )
            term_row_keys, distinct_counts = np.unique(
                term_row_keys, return_counts=True
            )
            term_ids, term_rows = np.divmod(term_row_keys, len(batch))
            variety = np.bincount(
                term_ids,
                (np.frexp(distinct_counts)[1] - 1) * toxic[term_rows],
                len(terms.dictionary),
            )
            counts = np.bincount(
                term_ids * 2 + toxic[term_rows], minlength=2 * len(terms.dictionary)
            ).reshape(-1, 2)
            counts_batch = pa.record_batch(
                {
                    "text": terms.dictionary,
                    "is_stem": np.full(len(counts), length is not None),
                    "toxic": counts[:, 1],
                    "clean": counts[:, 0],
                    "variety": variety.astype(np.int64),
                }
            )
            yield counts_batch.filter(counts.any(axis=1))


def _select_candidate_terms(counts: DataFrame, max_terms: int) -> dict[Term, float]:
    """Return candidate terms with their log-likelihood ratio for toxicity, strongest and most specific first.

    A stem's evidence is boosted when multiple toxic texts each use it in several distinct words.
    """
    base_rate = (
        counts.where("NOT is_stem")
        .selectExpr("try_divide(sum(toxic), sum(toxic + clean))")
        .first()[0]
    )
    if not base_rate or base_rate == 1:
        return {}
    llr_expr = f"toxic * ln(precision / {base_rate}) + IF(clean = 0, 0, clean * ln((1 - precision) / {1 - base_rate}))"
    evidence = (
        f"({llr_expr}) * IF(toxic > 1 AND variety >= toxic, 1 + variety / toxic, 1)"
    )
    top_terms = (
        counts.selectExpr(
            "*", "toxic / (toxic + clean) AS precision", f"{evidence} AS evidence"
        )
        .where(
            f"precision >= greatest({_MIN_PRECISION}, {base_rate}) AND evidence >= {_MIN_EVIDENCE}"
        )
        .orderBy(desc("evidence"), "is_stem", F.length("text").desc(), "text")
        .limit(max_terms)
    )
    candidates = {
        Term(row.text, row.is_stem): row.evidence for row in top_terms.collect()
    }
    best_by_stem = {}
    for term, evidence in candidates.items():
        for stem in {
            Term(term.text[:length], True)
            for length in _STEM_LENGTHS
            if length < len(term.text)
        }:
            best_by_stem.setdefault(stem, evidence)
    return {
        term: score
        for term, score in candidates.items()
        if score >= best_by_stem.get(term, 0) + _MIN_STEM_GAIN
    }


def _count_matches(examples: DataFrame, terms: list[Term]) -> DataFrame:
    """Count lexicon matches per example, term and context."""
    schema = pa.schema(
        {
            "example": pa.int64(),
            "toxic": pa.bool_(),
            "term": pa.int32(),
            "times": pa.int32(),
        }
        | dict.fromkeys(["alone", *CONTEXT_WEIGHTS], pa.bool_())
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(terms)
        for batch in batches:
            labels = list(zip(batch["example"].to_pylist(), batch["toxic"].to_pylist()))
            hit_counts = Counter(
                (hit.owner, hit.term, hit.alone, *hit.context)
                for hit in matcher.hits(batch["text"])
            )
            rows = [
                (*labels[row_index], term, count, *flags)
                for (row_index, term, *flags), count in hit_counts.items()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return examples.mapInArrow(match_batches, from_arrow_schema(schema))


def _filter_by_attribution(
    examples: DataFrame, candidates: dict[Term, float]
) -> dict[Term, float]:
    """Keep candidates whose mean evidence-weighted attribution across their toxic examples reaches `_MIN_CREDIT`.

    This drops rare words from a toxic text with many near-duplicates, which look as predictive as real abuse.
    """
    if not candidates:
        return {}
    terms = list(candidates)
    evidence_table = pa.table(
        {
            "term": np.arange(len(terms), dtype=np.int32),
            "evidence": list(candidates.values()),
        }
    )
    matches = (
        _count_matches(examples.where("toxic"), terms)
        .select("example", "term")
        .distinct()
    )
    attributions = matches.join(
        broadcast(examples.sparkSession.createDataFrame(evidence_table)), "term"
    ).selectExpr(
        "term",
        "pow(evidence, 1.5) / sum(pow(evidence, 1.5)) OVER (PARTITION BY example) AS share",
    )
    selected = aggregate(attributions, ["term"], credit="avg(share)").where(
        f"credit >= {_MIN_CREDIT}"
    )
    return {
        terms[row.term]: candidates[terms[row.term]]
        for row in sorted(selected.collect())
    }


def _fit_weights(
    examples: DataFrame, evidence: dict[Term, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return MAP estimates of the term log-odds, isolation penalties, context weights and background log-odds.

    Priors are Gaussian with unit variance. A term's isolation penalty grows with the log ratio of the strongest
    evidence to its own, and is higher for stems.
    """
    terms = list(evidence)
    evidence_gap = np.log(
        max(evidence.values(), default=1) / np.array(list(evidence.values()))
    )
    penalty_features = np.column_stack([evidence_gap, [term.is_stem for term in terms]])
    hits = (
        _count_matches(examples, terms)
        .toArrow()
        .sort_by([(name, "ascending") for name in ("example", "term")])
    )
    is_first_hit = arrays.run_start_mask(hits["example"].to_numpy())
    example_indices = np.cumsum(is_first_hit) - 1
    term_ids = hits["term"].to_numpy()
    hit_counts = hits["times"].to_numpy()
    context_flags = [hits[name].to_numpy() for name in CONTEXT_WEIGHTS]
    features = np.column_stack(
        [
            *context_flags,
            -penalty_features[term_ids] * hits["alone"].to_numpy()[:, None],
        ]
    )
    toxic = hits["toxic"].to_numpy()[is_first_hit]
    # Represent the examples without hits as two extra rows, one per label, weighted by their counts.
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    sample_weights = np.append(
        np.ones(len(toxic)), [n_toxic - toxic.sum(), n_clean - (~toxic).sum()]
    )
    toxic = np.append(toxic, [True, False])

    prior = np.array(
        [
            *[_PRIOR_LOG_ODDS] * len(terms),
            *CONTEXT_WEIGHTS.values(),
            *_PRIOR_ISOLATION_PENALTIES,
            _PRIOR_BACKGROUND,
        ]
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        log_odds = params[term_ids] + features @ params[len(terms) : -1]
        hazard = np.bincount(
            example_indices, hit_counts * np.logaddexp(0, log_odds), len(toxic)
        ) + np.logaddexp(0, params[-1])
        hazard_grad = sample_weights * np.where(
            toxic, np.exp(-hazard) / -np.expm1(-hazard), -1
        )
        hit_grad = hazard_grad[example_indices] * hit_counts * _sigmoid(log_odds)
        likelihood_grads = [
            np.bincount(term_ids, hit_grad, len(terms)),
            hit_grad @ features,
            [hazard_grad.sum() * _sigmoid(params[-1])],
        ]
        return np.concatenate(likelihood_grads) - (params - prior)

    exact_log_odds, context_weights, (*penalty_weights, background) = np.split(
        _maximize_rprop(prior, gradient), [len(terms), len(terms) + len(context_flags)]
    )
    # Cap the log-odds so that a mitigating context absent from the training data can still offset any term.
    return (
        np.minimum(exact_log_odds, _MAX_LOG_ODDS),
        penalty_features @ np.maximum(penalty_weights, 0),
        context_weights,
        float(background),
    )


def _maximize_rprop(
    initial_params: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Rprop gradient ascent. Each step size grows while its gradient keeps its sign, up to a decaying maximum."""
    params = initial_params.copy()
    steps = np.full(len(initial_params), 0.1)
    prev_direction = np.zeros(len(initial_params))
    max_step = 1.0
    while steps.max() > 1e-4:
        direction = np.sign(gradient(params))
        max_step *= 0.98
        steps = np.minimum(
            steps * np.where(direction * prev_direction > 0, 1.2, 0.5), max_step
        )
        params += direction * steps
        prev_direction = direction
    return params


def _lookalikes(counts: DataFrame, terms: list[Term]) -> dict[int, dict[str, int]]:
    """Map each term index to the benign words within its edit distance and their clean example counts.

    A word is benign if it occurs in at least as many clean examples as toxic ones. Each word is listed only under
    its closest term, so the result size is bounded by the training vocabulary.
    """

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(terms)
        for batch in batches:
            fuzzy_hits = [
                (hit.owner, hit.term)
                for hit in matcher.hits(batch["text"])
                if hit.edits
            ]
            row_indices, term_ids = np.array(fuzzy_hits, np.int32).reshape(-1, 2).T
            yield batch.take(row_indices).append_column("term", pa.array(term_ids))

    benign_words = counts.where("NOT is_stem AND clean >= toxic").select(
        "text", "clean"
    )
    fuzzy_matches = benign_words.mapInArrow(
        find_fuzzy_matches, "text string, clean long, term int"
    )
    lookalikes = defaultdict(dict)
    for row in fuzzy_matches.collect():
        lookalikes[row.term][row.text] = row.clean
    return lookalikes


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

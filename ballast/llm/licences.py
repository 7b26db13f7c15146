"""Detect licence notices using a positional index of each template's rarest words.

The first pass counts the documents containing each template word to compute its inverse document
frequency (IDF). The second looks up each document's rarest licence words and uses their postings
to generate candidate start positions. A candidate matches if enough of the template's words occur
near their expected relative positions and all of its key phrases occur verbatim.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from ballast.llm.batches import to_list_array, map_chunks, offsets_to_segment_ids
from ballast.llm.licence_templates import LICENCE_BY_PHRASE, TEMPLATES, LicenceTemplate
from ballast.llm.tables import sanitise_text, with_struct_fields
from ballast.llm.words import ALPHANUMERIC, Words

MATCH_TYPE = pa.struct(
    {"label": pa.string(), "word": pa.int64(), "score": pa.float64()}
)
SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(MATCH_TYPE),
        "notices": pa.list_(MATCH_TYPE),
    }
)


def _split_words(text: str) -> list[bytes]:
    words = Words.of(pa.array([text]), ALPHANUMERIC)
    return [words.data[start:end] for start, end in zip(words.starts, words.ends)]


def _term_presence_matrix(
    words: Words, codes: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Return a boolean document-term matrix of the vocabulary words present in each text."""
    presence = np.zeros((len(words.offsets) - 1, vocabulary_size + 1), bool)
    presence[offsets_to_segment_ids(words.offsets), codes] = True
    return presence[:, :-1]


def _find_phrase_positions(codes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Return the start position of every exact occurrence of `phrase` in `codes`."""
    positions = np.flatnonzero(
        codes[: max(len(codes) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset, code in enumerate(phrase[1:], 1):
        positions = positions[codes[positions + offset] == code]
    return positions


def _any_between(
    positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, low) < np.searchsorted(
        positions, high, side="right"
    )


def document_frequencies(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """Count the rows of `docs` that contain each word in `vocabulary`."""

    def get_distinct_codes(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        doc_indices, codes = np.nonzero(
            _term_presence_matrix(words, words.codes(vocabulary), len(vocabulary))
        )
        return to_list_array(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)), pa.array(codes)
        )

    codes_col = map_chunks(
        sanitise_text("text"), lambda: get_distinct_codes, pa.list_(pa.int64())
    )
    counts_df = (
        docs.select(codes_col.alias("codes"))
        .select(explode("codes"))
        .groupBy("col")
        .count()
    )
    frequencies = np.zeros(len(vocabulary))
    for code, count in counts_df.collect():
        frequencies[code] = count
    return frequencies


class _IndexedTemplate:
    """A template encoded as word codes, with positional postings for its rarest words."""

    def __init__(
        self,
        template: LicenceTemplate,
        code_by_word: dict,
        idf: np.ndarray,
        min_score: float,
    ):
        def encode(text: str) -> np.ndarray:
            return np.array(
                [code_by_word[word] for word in _split_words(text)], np.int64
            )

        self.label = template.label
        self.min_score = min_score - 1e-9
        self.codes = encode(template.text)
        self.key_phrases = [encode(phrase) for phrase in template.key_phrases]
        if not all(map(len, [self.codes, *self.key_phrases])):
            raise ValueError(
                f"the text or a key phrase of {template.label!r} has no words"
            )
        self.weights = idf[self.codes] / idf[self.codes].sum()
        # Index words, rarest first, until the unindexed words alone cannot reach `min_score`.
        self.postings = defaultdict(list)
        unindexed_weight = 1.0
        for position in np.argsort(-self.weights, kind="stable"):
            if unindexed_weight >= self.min_score:
                self.postings[self.codes[position]].append(position)
                unindexed_weight -= self.weights[position]

    def matches(self, codes: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and scores of this template's matches in a document.

        A word scores if it occurs within `slack` of its expected position, next to one of its two
        template neighbours. Starts within `slack` of those implied by the postings are therefore
        also candidates, ordered after the exact ones.
        """
        candidates = [
            np.subtract.outer(np.flatnonzero(codes == code), positions).ravel()
            for code, positions in self.postings.items()
        ]
        starts, votes = np.unique(np.concatenate(candidates), return_counts=True)
        nearby_starts = np.setdiff1d(
            np.add.outer(starts, np.arange(-slack, slack + 1)), starts
        )
        starts = np.append(starts[np.argsort(-votes, kind="stable")], nearby_starts)
        length = len(self.codes)
        ngram_size = min(2, len(self.codes))
        scores = np.zeros(len(starts))
        prev_ngram_matched = False
        for position, weight in enumerate(self.weights):
            ngram_matched = position + ngram_size <= length and _any_between(
                _find_phrase_positions(
                    codes, self.codes[position : position + ngram_size]
                ),
                starts + position - slack,
                starts + position + slack,
            )
            scores += weight * (ngram_matched | prev_ngram_matched)
            prev_ngram_matched = ngram_matched
        is_match = scores >= self.min_score
        for phrase in self.key_phrases:
            max_starts = starts + length - len(phrase) + slack
            is_match &= _any_between(
                _find_phrase_positions(codes, phrase), starts - slack, max_starts
            )
        return starts[is_match], np.minimum(scores[is_match].round(9), 1.0)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = LICENCE_BY_PHRASE,
    min_score: float = 0.7,
    slack: int = 6,
) -> DataFrame:
    """Scan the full `text` of every row for licence mentions and notices.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Adds
    `n_words` and two arrays of `label`, `word` (zero-based start position) and `score`, sorted by
    start: `mentions` holds every exact occurrence of the `phrases`, and `notices` the best match
    for each of the `templates`. The score is the matched fraction of the template's IDF weight and
    is at least `min_score`. There is no limit on the number of licences reported per document.

    Existing columns with the same names are overwritten. Null or empty text yields no words and no
    matches. Duplicate rows get identical results and each count towards the IDF. Only the `text`
    column is read. An empty input returns an empty DataFrame.
    """
    phrase_templates = [
        LicenceTemplate(label, phrase, (phrase,)) for phrase, label in phrases.items()
    ]
    word_sets = [
        set(_split_words(" ".join([t.text, *t.key_phrases])))
        for t in [*phrase_templates, *templates]
    ]
    vocabulary = sorted(set().union(*word_sets))
    # Count the templates as documents too, so that "the" does not get a high IDF in a small corpus.
    template_frequencies = [
        sum(word in word_set for word_set in word_sets) for word in vocabulary
    ]
    frequencies = document_frequencies(docs, vocabulary) + template_frequencies
    idf = np.log1p((docs.count() + len(word_sets)) / frequencies)
    code_by_word = {word: code for code, word in enumerate(vocabulary)}
    index = [
        _IndexedTemplate(template, code_by_word, idf, 1.0)
        for template in phrase_templates
    ]
    index += [
        _IndexedTemplate(template, code_by_word, idf, min_score)
        for template in templates
    ]
    term_weights = np.array(
        [np.bincount(t.codes, t.weights, len(vocabulary)) for t in index]
    )
    min_scores = np.array([template.min_score for template in index])

    def scan_chunk(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        codes = words.codes(vocabulary)
        results = [
            {"n_words": n, "mentions": [], "notices": []}
            for n in np.diff(words.offsets)
        ]
        is_candidate = (
            _term_presence_matrix(words, codes, len(vocabulary)) @ term_weights.T
            >= min_scores
        )
        for doc_idx, template_idx in zip(*np.nonzero(is_candidate)):
            template, doc_codes = (
                index[template_idx],
                codes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]],
            )
            if template_idx < len(phrase_templates):
                starts, _ = template.matches(doc_codes, 0)
                results[doc_idx]["mentions"] += [
                    (template.label, start, 1.0) for start in starts
                ]
            else:
                starts, scores = template.matches(doc_codes, slack)
                if len(starts):
                    start = max(starts[scores.argmax()], 0)
                    results[doc_idx]["notices"].append(
                        (template.label, start, scores.max())
                    )
        for result in results:
            for matches in (result["mentions"], result["notices"]):
                matches.sort(key=lambda match: match[1])
        return pa.array(results, SCAN_RESULT_TYPE)

    return with_struct_fields(
        docs, map_chunks(sanitise_text("text"), lambda: scan_chunk, SCAN_RESULT_TYPE)
    )

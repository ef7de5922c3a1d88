"""Match licence-related passages to templates using cosine similarity of sparse TF-IDF vectors."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

# Only passages containing one of these keywords are scored.
KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain|released under|\bgpl|\bcc(0|.by)\b"

_KEYWORD_REGEX = re.compile(KEYWORD_PATTERN)
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s[^\w.!?]*(?=[^\W\da-z_])")
_CLAUSE_BREAK = re.compile(r" [-–—] |[;(]|\. |,? see ")
# Maximum number of sentences allowed between consecutive keyword sentences in the same block.
_BLOCK_GAP = 1
_MAX_PASSAGE_SENTENCES = 4


def count_terms(text: str) -> Counter[str]:
    """Count word unigrams and bigrams, ignoring case, punctuation and comment markers."""
    words = _WORD.findall(text.lower().replace("licence", "license"))
    return Counter([*words, *map(" ".join, zip(words, words[1:]))])


def extract_passages(text: str) -> Iterator[str]:
    """Yield lines, clauses and sentences containing a keyword, short runs of those sentences, and their full blocks."""
    for line in filter(_KEYWORD_REGEX.search, text.split("\n")):
        yield line
        yield from filter(_KEYWORD_REGEX.search, _CLAUSE_BREAK.split(line))
    sentences = [
        part
        for paragraph in _PARAGRAPH_BREAK.split(text)
        for part in _SENTENCE_BREAK.split(paragraph)
    ]
    match_indices = np.array(
        [i for i, sentence in enumerate(sentences) if _KEYWORD_REGEX.search(sentence)],
        int,
    )
    for block in filter(
        len,
        np.split(
            match_indices, np.flatnonzero(np.diff(match_indices) > _BLOCK_GAP + 1) + 1
        ),
    ):
        yield " ".join(sentences[block[0] : block[-1] + 1])
        for i, first in enumerate(block):
            yield from (
                " ".join(sentences[first : last + 1])
                for last in block[i : i + _MAX_PASSAGE_SENTENCES]
            )


class TemplateIndex:
    """An inverted index of L2-normalized TF-IDF vectors.

    A term's document frequency is the number of licences that use it, so a text's match depends only on the
    templates and not on the rest of the corpus. Out-of-vocabulary terms get the highest IDF.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        templates = sorted(templates)
        self.licences = [licence for licence, _ in templates]
        licences_by_term = defaultdict(set)
        for licence, text in templates:
            for term in count_terms(text):
                licences_by_term[term].add(licence)
        self.rarest = 1 + math.log(1 + len(set(self.licences)))
        self.rarity = {
            term: self.rarest - math.log(1 + len(licences))
            for term, licences in licences_by_term.items()
        }

        postings = defaultdict(list)
        for template_id, (_, text) in enumerate(templates):
            for term, weight in self._vector(count_terms(text)).items():
                postings[term].append((template_id, weight))
        self.postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def match(
        self, text: str, include_full_text: bool, min_score: float
    ) -> tuple[str, float] | None:
        """Return the licence and cosine similarity of the top-ranked passage that reaches ``min_score``, or None.

        Passages are ranked by squared similarity times distinct term count, so a full notice outranks a single
        line within it. With ``include_full_text``, the entire text is also scored as a passage.
        """
        matches = []
        for passage in {
            *extract_passages(text),
            *([text] if include_full_text else []),
        }:
            vector = self._vector(count_terms(passage))
            similarities = np.zeros(len(self.licences))
            for term, weight in vector.items():
                if term in self.postings:
                    template_ids, template_weights = self.postings[term]
                    similarities[template_ids] += weight * template_weights
            if (score := min(similarities.max(), 1.0)) >= min_score:
                matches.append(
                    (
                        -(score**2) * len(vector),
                        self.licences[similarities.argmax()],
                        float(score),
                    )
                )
        return min(matches)[1:] if matches else None

    def _vector(self, counts: Counter[str]) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count)) * self.rarity.get(term, self.rarest)
            for term, count in counts.items()
        }
        norm = math.sqrt(sum(weight**2 for weight in weights.values()))
        return {term: weight / norm for term, weight in weights.items()}

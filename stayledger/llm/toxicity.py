"""Toxicity scores from a lexicon that labelled documents teach.

The lexicon holds beginnings of words that many toxic documents have and
clean ones hardly do. Its trie is searched with Levenshtein automata, so a
term is also found with one letter wrong, missing or too many. Both run as one
automaton whose states are built when a text first needs them; a word then
costs one look-up a letter.

How much a misspelled term tells is learnt apart from its exact form, since
some terms have harmless neighbours. A window around each hit tells a quoted
term from one that is used; documents are scored by the strongest and by all
terms of either kind.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm.shared import sample_by_key, written

THRESHOLD = 0.3
# Labelled documents a model learns from, about, and terms of its lexicon.
SAMPLE_ROWS, TERMS = 20_000, 2_000
# Toxic documents that a term needs, letters of a term, and letters from which one may be wrong.
SUPPORT, SHORTEST, LONGEST, FORGIVING = 3, 3, 12, 5
# Tokens after a quoted term within which the quotation must end.
WINDOW = 12
# Words whose hits a task keeps, and counted terms it keeps before it passes them on.
CACHED, COUNTED = 500_000, 500_000
# Share of an exact term's evidence that its misspellings start with.
BORROWED = 0.1

# Words, with signs that may stand for letters inside, and double quotation marks.
_TOKENS = re.compile(r'\w(?:[\w@$*]*\w)?|["“”„«»]')
_OPENS, _CLOSES, _EITHER = {"„", "«"}, {"”", "»"}, {'"', "“"}  # “ opens in English and closes in German


def word_starts(text: str | None) -> set[str]:
    """Beginnings, ``SHORTEST`` to ``LONGEST`` letters long, of the text's words."""
    words = {w[:LONGEST] for w in _TOKENS.findall((text or "").lower())}
    return {w[:n] for w in words for n in range(SHORTEST, len(w) + 1)}


class TermAutomaton:
    """Finds, at the start of a word, the first term in ``terms`` that is
    there exactly and the first one that is there with one edit."""

    def __init__(self, terms: list[str]):
        self.count = len(terms)
        self.next: list[dict[str, int]] = [{}]
        self.term = [self.count]  # the term that ends at a node
        self.forgiving = [False]  # whether a term below a node may have an edit
        for i, term in enumerate(terms):
            node = 0
            for letter in term:
                self.forgiving[node] |= len(term) >= FORGIVING
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(self.count)
                    self.forgiving.append(False)
                node = self.next[node][letter]
            self.term[node] = min(self.term[node], i)
            self.forgiving[node] |= len(term) >= FORGIVING
        self.lengths = [len(t) for t in terms] + [FORGIVING]
        self.start = self._state({(0, 0)})
        self.words: dict[str, tuple[int, int]] = {}

    def _state(self, places: set[tuple[int, int]]) -> tuple:
        """(exact term, edited term, transitions, places): ``places`` are
        trie nodes with the edits made so far. A letter may be missing."""
        places = places | {(below, 1) for node, edits in places if not edits and self.forgiving[node] for below in self.next[node].values()}
        exact = min((self.term[n] for n, edits in places if not edits), default=self.count)
        edited = min((self.term[n] for n, edits in places if edits and self.lengths[self.term[n]] >= FORGIVING), default=self.count)
        return exact, edited, {}, places

    def _step(self, state: tuple, letter: str) -> tuple | None:
        after = set()
        for node, edits in state[3]:
            if letter in self.next[node]:
                after.add((self.next[node][letter], edits))
            if not edits and self.forgiving[node]:
                after.add((node, 1))  # a letter too many
                after.update((below, 1) for below in self.next[node].values())
        state[2][letter] = found = self._state(after) if after else None
        return found

    def find(self, word: str) -> tuple[int, int]:
        """(exact, edited) terms by their place in ``terms``, its length for none."""
        found = self.words.get(word)
        if found is None:
            state, exact, edited = self.start, self.count, self.count
            for letter in word[:LONGEST + 1]:
                state = state[2][letter] if letter in state[2] else self._step(state, letter)
                if state is None:
                    break
                exact, edited = min(exact, state[0]), min(edited, state[1])
            if len(self.words) >= CACHED:
                self.words.clear()
            self.words[word] = found = exact, edited
        return found

    def hits(self, text: str | None) -> list[int]:
        """Different hits of a text, each as 4 * term + 2 * edited + quoted."""
        tokens = _TOKENS.findall((text or "").lower())
        none = (self.count, self.count)
        known = {w: found for w in set(tokens) if len(w) >= SHORTEST and (found := self.find(w)) != none}
        if not known:
            return []
        out, marks = set(), [i for i, t in enumerate(tokens) if len(t) == 1 and not t.isalnum()]
        ends = iter([*marks, len(tokens) + WINDOW + 1])
        end, is_open = next(ends), False
        for i, token in enumerate(tokens):
            if i == end:
                is_open = token in _OPENS or token in _EITHER and not is_open
                end = next(ends)
            elif token in known:
                exact, edited = known[token]
                term = exact * 4 if exact < self.count else edited * 4 + 2
                out.add(term + (is_open and end - i <= WINDOW))
        return sorted(out)


def strength(toxic: np.ndarray, clean: np.ndarray, of_toxic: float, of_clean: float) -> np.ndarray:
    """How much likelier toxic documents have a term, as a logarithm that
    leaves out what chance may have added."""
    odds = np.log((toxic + 0.5) / (of_toxic + 1)) - np.log((clean + 0.5) / (of_clean + 1))
    return np.maximum(0, odds - np.sqrt(1 / (toxic + 0.5) + 0.5 / (clean + 0.5)))


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray  # of each term, exact and edited
    bias: float
    factors: np.ndarray
    automaton: list[TermAutomaton] = field(default_factory=list)

    def __getstate__(self):  # tasks build the automaton themselves
        return {**self.__dict__, "automaton": []}

    def score(self, text: str | None) -> float:
        if not self.automaton:
            self.automaton.append(TermAutomaton(self.terms))
        hits = np.array(self.automaton[0].hits(text), np.int64)
        return float(1 / (1 + np.exp(-np.clip(self.bias + _shape(hits, self.weights[hits >> 1]) @ self.factors, -40, 40))))


def _shape(hits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The strongest and all hits of a document, first those used, then those quoted."""
    out = []
    for quoted in (0, 1):
        own = weights[(hits & 1) == quoted]
        out += [own.max(initial=0), np.log1p(own.sum())]
    return np.array(out)


# Factors before anything is learnt: a term that is used tells much, a quoted one little.
_PRIOR = np.array([1.0, 1.0, 0.1, 0.1])


def fit(terms: list[str], exact: np.ndarray, documents: list[tuple[int, list[int]]], of_toxic: int, of_clean: int) -> ToxicityModel:
    """Learn from (label, hits) of ``documents`` and ``exact``, the numbers of
    toxic and clean documents with each term. A document is judged by what the
    others say of its terms."""
    labels = np.array([y for y, _ in documents], bool)
    counts = np.repeat(exact[:, None, :], 2, 1).astype(float) if len(terms) else np.zeros((0, 2, 2))
    counts[:, 1] *= BORROWED
    for y, hits in documents:
        for term in {h >> 2 for h in hits if h & 2}:
            counts[term, 1, 0 if y else 1] += 1
    flat = counts.reshape(-1, 2)
    shapes = np.zeros((len(documents), 4))
    for i, (y, hits) in enumerate(documents):
        if hits:
            at = np.array(hits)
            others = np.maximum(0, flat[at >> 1] - ([1, 0] if y else [0, 1]))
            shapes[i] = _shape(at, strength(others[:, 0], others[:, 1], of_toxic, of_clean))
    x = np.c_[np.ones(len(shapes)), shapes]
    prior = np.r_[np.log((of_toxic + 0.5) / (of_clean + 0.5)) - 1, _PRIOR]
    w, pull = prior.copy(), np.r_[0.01, np.ones(4)]
    for _ in range(30):  # Newton steps, pulled towards the prior
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (labels - p) - pull * (w - prior))
        w += np.clip(step, -2, 2)
    return ToxicityModel(terms, strength(flat[:, 0], flat[:, 1], of_toxic, of_clean), float(w[0]), np.maximum(0, w[1:]))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """A model from about ``SAMPLE_ROWS`` labelled documents, chosen by a hash
    of their keys; labels other than 0 and 1 are left out. Without toxic
    documents every score is low."""
    known = labels.where(labels[label].isin(0, 1)).select(labels[key].alias("_key"), labels[label].alias("_toxic")).dropDuplicates(["_key"])
    chosen = F.broadcast(sample_by_key(known, "_key", SAMPLE_ROWS))
    # Copies of a text would make its words look common.
    sample = written(docs.select(docs[key].alias("_key"), docs[text].alias("_text")).join(chosen, "_key")
                     .dropDuplicates(["_text", "_toxic"]).select("_text", "_toxic"), "labelled-texts")

    def count(batches):
        found = (Counter(), Counter())

        def rows():
            keys = sorted(found[0].keys() | found[1].keys())
            out = pa.record_batch([pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in found)], names=["term", "toxic", "clean"])
            found[0].clear()
            found[1].clear()
            return out

        for batch in batches:
            for t, y in zip(batch.column(0), batch.column(1), strict=True):
                found[0 if y.as_py() else 1].update(word_starts(t.as_py()))
                if len(found[0]) + len(found[1]) > COUNTED:
                    yield rows()
        yield rows()

    of = dict(sample.groupBy("_toxic").count().collect())
    of_toxic, of_clean = of.get(1, 0), of.get(0, 0)
    counts = sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    likely = counts.where((F.col("toxic") >= SUPPORT) & (F.col("clean") * 2 * max(1, of_toxic) <= F.col("toxic") * max(1, of_clean)))
    order = F.col("toxic") / (F.col("clean") * max(1, of_toxic) / max(1, of_clean) + 1)
    best = likely.orderBy(F.desc(order), F.desc(F.length("term")), "term").limit(TERMS).collect()
    terms = [r.term for r in best]

    def find(batches):
        automaton = TermAutomaton(terms)
        for batch in batches:
            yield pa.record_batch([batch.column(1), pa.array([automaton.hits(t.as_py()) for t in batch.column(0)], pa.list_(pa.int32()))], names=["toxic", "hits"])

    documents = [(r.toxic, r.hits) for r in sample.select("_text", F.col("_toxic").cast("int")).mapInArrow(find, "toxic int, hits array<int>").collect()]
    return fit(terms, np.array([(r.toxic, r.clean) for r in best]).reshape(-1, 2), documents, of_toxic, of_clean)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, score, predicted) of every whole text: score from 0 to 1,
    predicted 1 from ``THRESHOLD`` on. Null and empty texts score as texts
    without a hit, repeated rows get a row each."""
    schema = T.StructType([docs.schema[key], T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def run(batches):
        for batch in batches:
            scores = np.array([model.score(t.as_py()) for t in batch.column(1)], float)
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], names=schema.names)

    return docs.select(docs[key], docs[text]).mapInArrow(run, schema)

"""Toxicity scores from a weighted finite-state grammar over clauses.

Every word becomes one symbol.  Four small transducers, for threats, targets,
negation and reported speech, each rewrite the symbols of a clause; their
composition is one machine that writes each insult or threat together with its
context: whether the clause addresses someone, negates it or only reports it.
A text is scored by its matched clauses, not by isolated words.

Insults, threats and all weights are learned from labelled texts.  The closed
word classes below are given.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text_hashes import text_function

#: Words of address, negation, report, intent and threat in English, German, French and Spanish.
TARGETS = """you your yourself he she they them him her these those people
du dich dir dein deine ihr euch euer er sie tu toi ton ta vous votre il elle ils elles eux
usted ustedes tú ti tus él ella ellos ellas vosotros""".split()
NEGATIONS = """not no never nobody isn aren wasn don doesn didn nicht kein keine keinen nie niemals
ne pas jamais aucun aucune nunca jamás tampoco""".split()
REPORTS = """said says say saying told tells wrote writes called calls quoted claimed reported
sagte sagt schrieb nannte behauptete dit disait écrit appelé dijo dice escribió llamó""".split()
INTENTS = """will shall gonna going werde werden wirst vais vas va vont voy vamos van""".split()
THREATS = """kill hurt destroy punch stab shoot strangle murder beat
töten umbringen schlagen erschießen tuer frapper détruire matar golpear destruir""".split()

#: Labelled rows that are read to learn the insults and the weights.
TRAINING_ROWS = 30_000
#: Letters of a stem; a word whose stem is an insult pattern counts as one.
STEM = 5
#: Words after a negation or a word of intent that it still reaches.
REACH = 3
#: Words whose symbol a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000

_TOKENS = re.compile(r"\w+|[.!?;:\n]+")
#: Context of a match: bit 0 addressed, bit 1 negated, bit 2 reported.
_CONTEXTS = 8


#: Other words, targets, negations, reporting verbs, words of intent, and words that threaten after one.
_WORDS = "oTNRWH"
#: Insults and threats, with the marks that the transducers add, and the context that the marks stand for.
_MATCHES = {kind + "".join(marks): sum(1 << bit for bit, mark in enumerate(marks) if mark)
            for kind in "IK" for marks in product(("", "a"), ("", "n"), ("", "r"))}


class Transducer:
    """A finite-state machine that rewrites a clause symbol by symbol.

    ``rule`` gives the next state and the symbol written for a state and a
    symbol read, or None where the machine rejects the clause.  With several
    start states the machine guesses; the guess holds if the clause ends in a
    final state.
    """

    def __init__(self, starts: Iterable[Hashable], rule: Callable, is_final: Callable = lambda state: True) -> None:
        numbers = {state: number for number, state in enumerate(starts)}
        self.starts = list(numbers.values())
        self.arcs: dict[tuple[int, str], tuple[int, str]] = {}
        states = list(numbers)
        for state in states:
            for symbol in (*_WORDS, *_MATCHES):
                arc = rule(state, symbol)
                if arc is not None:
                    if arc[0] not in numbers:
                        numbers[arc[0]] = len(numbers)
                        states.append(arc[0])
                    self.arcs[numbers[state], symbol] = (numbers[arc[0]], arc[1])
        self.finals = {number for state, number in numbers.items() if is_final(state)}

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this machine writes."""
        def rule(state: tuple[int, int], symbol: str) -> tuple[tuple[int, int], str] | None:
            own = self.arcs.get((state[0], symbol))
            its = other.arcs.get((state[1], own[1])) if own else None
            return ((own[0], its[0]), its[1]) if its else None

        return Transducer(product(self.starts, other.starts), rule, lambda state: state[0] in self.finals and state[1] in other.finals)

    def matches(self, clause: str) -> list[tuple[int, int]]:
        """Position and context of each insult or threat that the machine writes for a clause."""
        for state in self.starts:
            found = []
            for at, symbol in enumerate(clause):
                state, written = self.arcs.get((state, symbol), (None, ""))
                if state is None:
                    break
                if written in _MATCHES:
                    found.append((at, _MATCHES[written]))
            if state in self.finals:
                return found
        return []


def _marked(symbol: str, mark: str, applies: bool) -> str:
    return symbol + mark if applies and symbol in _MATCHES else symbol


def _threat(left: int, symbol: str) -> tuple[int, str]:
    """Words that threaten do so only shortly after a word of intent; others pass."""
    return REACH if symbol == "W" else max(left - 1, 0), ("K" if left else "o") if symbol == "H" else symbol


def _target(state: str, symbol: str) -> tuple[str, str] | None:
    """Guess at the start whether the clause will address someone, and mark matches if so."""
    if symbol == "T":
        return None if state == "nobody" else ("met", symbol)
    return state, _marked(symbol, "a", state != "nobody")


def _negation(left: int, symbol: str) -> tuple[int, str]:
    """Mark matches shortly after a negation."""
    return REACH if symbol == "N" else max(left - 1, 0), _marked(symbol, "n", left > 0)


def _report(reported: bool, symbol: str) -> tuple[bool, str]:
    """Mark matches from a reporting verb to the end of the clause."""
    return reported or symbol == "R", _marked(symbol, "r", reported)


CLAUSES = (Transducer([0], _threat)
           .then(Transducer(["nobody", "expected"], _target, lambda state: state != "expected"))
           .then(Transducer([0], _negation))
           .then(Transducer([False], _report)))


def composed(clause: str) -> list[tuple[int, int]]:
    """Run the composed transducers over a clause; give (position, context) of each insult or threat."""
    return CLAUSES.matches(clause)


@dataclass
class Grammar:
    """Insults, their stems and threats with their weights, and the weights of what the grammar matches."""

    words: dict[str, float]
    stems: dict[str, float]
    threats: dict[str, float]
    weights: np.ndarray | None = None

    def __post_init__(self) -> None:
        self._closed = {w: s for s, group in zip("TNRWK", (TARGETS, NEGATIONS, REPORTS, INTENTS, THREATS)) for w in group}
        self._symbols: dict[str, str] = {}

    def insult(self, word: str) -> float:
        """Weight of a word as an insult, 0 if it is none."""
        return max(self.words.get(word, 0.0), self.stems.get(word[:STEM], 0.0) if len(word) > STEM else 0.0)

    def symbol(self, token: str) -> str:
        """The one-letter class that the transducers read for a token."""
        if not (token[0].isalnum() or token[0] == "_"):
            return "."
        return self._closed.get(token) or ("I" if self.insult(token) else "H" if token in self.threats else "o")

    def features(self, text: str) -> np.ndarray:
        """What the grammar finds in a text: summed weights by context, and how dense they are."""
        tokens = _TOKENS.findall(text.lower())
        known = self._symbols
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.update((t, self.symbol(t)) for t in set(tokens).difference(known))
        symbols = "".join(map(known.__getitem__, tokens))
        out = np.zeros(2 * _CONTEXTS + 2)
        clauses = start = 0
        for clause in symbols.split("."):
            matches = composed(clause) if "I" in clause or "K" in clause or "H" in clause else []
            clauses += bool(matches)
            for at, context in matches:
                word, threat = tokens[start + at], clause[at] != "I"
                out[context + _CONTEXTS * threat] += self.threats.get(word, 1.0) if threat else self.insult(word)
            start += len(clause) + 1
        out[-2] = out[:_CONTEXTS].sum()
        out = np.log1p(out)
        out[-1] = clauses / (symbols.count(".") + 1)
        return out

    def scores(self, texts: pa.Array) -> pa.Array:
        """Probability that each text is toxic."""
        x = np.array([self.features(t or "") for t in texts.to_pylist()]).reshape(-1, 2 * _CONTEXTS + 2)
        return pa.array(1 / (1 + np.exp(-(x @ self.weights[1:] + self.weights[0]))), pa.float64())

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_symbols": {}}


def _log_odds(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Weight of patterns from the number of toxic and clean texts that hold them; weak ones go."""
    weight = (F.log((F.col("toxic") + 0.5) / F.lit(toxic + 1.0)) - F.log((F.col("clean") + 0.5) / F.lit(clean + 1.0)))
    return counts.withColumn("weight", weight).where("toxic >= 3 AND weight > 2.5")


def learn_patterns(sample: DataFrame) -> list[dict[str, float]]:
    """Words, word stems and words after one of intent that mark toxic texts in a bounded labelled sample."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}_]+")
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: w.substr(1, STEM))
    intended = F.regexp_extract_all(F.lower("text"), F.lit(rf"(?U)\b(?:{'|'.join(INTENTS)})(?=((?:\s+\w+){{1,{REACH}}}))"), F.lit(1))
    threats = F.flatten(F.transform(intended, lambda after: F.split(F.trim(after), r"\s+")))
    found = []
    for pattern in (words, stems, threats):
        counts = (sample.select("label", F.explode(F.array_distinct(pattern)).alias("pattern")).where("pattern <> ''")
                  .groupBy("pattern").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
        rows = _log_odds(counts, sizes.get(1, 0), sizes.get(0, 0)).collect()
        found.append({r["pattern"]: r["weight"] for r in rows})
    return found


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the first weight is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_grammar(sample: DataFrame) -> Grammar:
    """Learn from a bounded sample (``doc_id``, ``text``, ``label``), 1 for toxic.

    Two thirds of it give the insults and threats and the rest the weights, so that
    the weights see patterns as they do on new texts.  Without any row every
    text scores one half.
    """
    sample = sample.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))).persist()
    grammar = Grammar(*learn_patterns(sample.where("part > 0")))
    width = 2 * _CONTEXTS + 2

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = sample.where("part = 0").select("label", text_function(features, "array<double>")("text").alias("x")).collect()
    grammar.weights = fit_weights(np.array([r["x"] for r in rows]).reshape(-1, width), np.array([r["label"] for r in rows], float))
    sample.unpersist()
    return grammar


def with_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from one half) to texts; null texts score as empty ones.

    Columns of these names that are there already are replaced.
    """
    return (docs.withColumn("score", text_function(grammar.scores, "double")("text"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
